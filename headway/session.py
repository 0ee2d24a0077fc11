"""Session helpers: building a session, cutting lineage, locating stored tables."""

from __future__ import annotations

import atexit
import functools
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution for runtime
# re-planning (broadcast conversion, partition coalescing, skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "headway", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later stages and retries start from stored data."""
    return materialize(df)[0]


def materialize(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Store ``df`` and return it read back, plus ``metrics`` measured while writing.

    With a checkpoint folder configured (``spark.checkpoint.dir``) the rows
    are written once as a Parquet table under it, which cuts the lineage:
    a lost executor or a later stage reads the stored files instead of
    recomputing the plan, and what was shuffled for them is deleted at once
    instead of when the driver next collects garbage. Without one the rows are only persisted (results
    stay right; lost partitions are recomputed from lineage). ``metrics``
    are aggregate expressions, e.g. ``moved=F.count_if("moved")``, observed
    during the same write so they cost no extra pass.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    obs = Observation(f"m{uuid.uuid4().hex}") if metrics else None
    observed = df.observe(obs, *[m.alias(k) for k, m in metrics.items()]) if obs else df
    if root is None:
        kept = observed.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept, (obs.get if obs else {})
    path = f"{root.rstrip('/')}/headway-tables/{uuid.uuid4().hex}"
    if not _stored:
        atexit.register(_release_all, spark)
    _stored.add(path)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        observed.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before) if before else spark.conf.unset(_CLEANUP)
    kept = spark.read.schema(observed.schema).parquet(path)
    kept.stored_at = path
    return kept, (obs.get if obs else {})


#: Whether Spark deletes the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of intermediate tables that this process wrote and has not yet deleted.
_stored: set[str] = set()


def release(*frames: DataFrame | None) -> None:
    """Delete the stored rows of frames from ``cut_lineage`` or ``materialize``.

    Call it once neither a later step nor a returned DataFrame reads them.
    Other frames, and ``None``, are left alone. What a returned DataFrame still
    reads is deleted when the process ends.
    """
    for df in frames:
        path = getattr(df, "stored_at", None)
        if path in _stored:
            _delete(df.sparkSession, path)
        elif df is not None and df.storageLevel != StorageLevel.NONE:
            df.unpersist()


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the result of an iterative job and delete the tables it stored on its way."""

    @functools.wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        before = set(_stored)
        result = cut_lineage(job(*args, **kwargs))
        for path in _stored - before - {getattr(result, "stored_at", None)}:
            _delete(result.sparkSession, path)
        return result

    return run


def _delete(spark: SparkSession, path: str) -> None:
    _stored.discard(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _release_all(spark: SparkSession) -> None:
    if spark.sparkContext._jsc is not None:
        for path in list(_stored):
            _delete(spark, path)


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which the jobs store their tables.

    ``headway.warehouse`` wins when set; otherwise Spark's warehouse folder.
    """
    root = spark.conf.get("headway.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def scoped_table_path(spark: SparkSession, data_root: str, table: str) -> str:
    """Path of a stored table built from the inputs under ``data_root``.

    Outputs are kept apart per input folder, so jobs fed from different folders
    never replace each other's tables.
    """
    scope = os.path.basename(data_root.rstrip("/")) or "data"
    digest = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:8]
    return f"{warehouse_dir(spark)}/headway/{scope}-{digest}/{table}"
