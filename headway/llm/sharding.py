"""Sharding by extendible hashing: shards that all fit a byte limit.

A directory entry is a prefix of the bits of a row's hash. A bucket over the
limit splits on the next bit, the others stay whole. Bucket sizes at every
depth are sums of the sizes of the finest cells, so all splits of many levels
are found in one pass over the cells; only buckets that are still too large go deeper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import materialize, release

BITS = 62
_KEY_BITS = 40


def _prefix(bits, depth: int):
    return F.shiftrightunsigned(bits, BITS - depth)


def assign_shards(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """Deal documents into shards of at most ``limit`` bytes of text: ``doc_id, n_bytes, shard, shard_bytes``.

    ``shard`` is the bucket's hash prefix, written in bits. Rows of one ``doc_id`` stay
    together unless they exceed the limit by themselves. Only a single text over
    the limit makes a larger shard, of its own. Null texts take no bytes. Other columns are ignored.
    """
    key, row = F.xxhash64("doc_id"), F.xxhash64(F.monotonically_increasing_id())
    bits = F.shiftleft(F.shiftrightunsigned(key, 64 - _KEY_BITS), BITS - _KEY_BITS).bitwiseOR(F.shiftrightunsigned(row, 64 - BITS + _KEY_BITS))
    # stored once: the bits taken from the row's position must not change between steps
    rows, seen = materialize(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), bits.alias("bits")),
                             total=F.sum("n_bytes"))
    depth = min(BITS, (-(-(seen["total"] or 0) // limit)).bit_length() + 3)
    open_, leaves, above = rows, None, 0
    while True:
        cells = open_.groupBy(_prefix("bits", depth).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        levels = F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("depth")
        every = cells.select("*", levels).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {depth} - depth)"))
        sums = every.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fits = sums.where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == depth))
        # a bucket holds all that its parts do, so the first depth that fits is where splitting stops
        found = (every.drop("rows").join(fits, ["depth", "prefix"]).groupBy("cell")
                 .agg(F.min(F.struct("depth", "prefix", "shard_bytes", "rows")).alias("leaf")).select("cell", "leaf.*"))
        over = (F.col("shard_bytes") > limit) & (F.col("rows") > 1) & F.lit(depth < BITS)
        found, seen = materialize(found.withColumn("over", over), over=F.count_if("over"))
        level = open_.withColumn("cell", _prefix("bits", depth)).join(found, "cell")
        shard = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
        done = level.where("not over").select("doc_id", "n_bytes", shard.alias("shard"), "shard_bytes")
        leaves = done if leaves is None else leaves.unionByName(done)
        if not seen["over"]:
            result, _ = materialize(leaves)
            release(rows)
            return result
        open_, above, depth = level.where("over").select(*rows.columns), depth, min(BITS, depth + 6)


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20) -> None:
    """Write documents with unique ids as Parquet, one folder a shard."""
    shards = assign_shards(docs, limit).select("doc_id", F.concat(F.lit("b"), "shard").alias("shard"))
    docs.drop("shard").join(shards, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)
