"""Collection jobs: landed responses to the vehicle position history."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import utc_date
from headway.operators import realtime
from headway.operators.network import active_route_ids
from headway.operators.realtime import POSITION_COLUMNS
from headway.operators.service import reject_reason
from headway.plans.network import deactivate_routes
from headway.plans.study import RETIRED_ROUTES, Study
from headway.schemas import TABLES, conform_table
from headway.session import cut_lineage, release, scoped_table_path
from headway.sinks import append_new, overwrite_table, with_collected_date
from headway.sources.responses import response_scan

log = logging.getLogger(__name__)

REJECT_SCHEMA = "response_id bigint, route_id string, polled_at timestamp, element_index int, reason string"


@dataclass
class CollectResult:
    positions_written: int
    rejects_written: int


def collect_batch(responses: DataFrame, active_routes: DataFrame, positions_path: str,
                  rejects_path: str) -> CollectResult:
    """Turn landed responses into position rows and rejects, and append the new ones.

    Ids follow from the response and the entry's place in it, so responses that
    were collected before add nothing, however late or often they land. The
    entries are stored once and feed both outputs.
    """
    entries = cut_lineage(realtime.vehicle_entries(responses, active_routes))
    positions = with_collected_date(realtime.positions_from_entries(entries))
    rejects = realtime.rejects_from_entries(entries).withColumn("polled_date", utc_date("polled_at"))
    n_pos = append_new(positions, positions_path, ["position_id"], "collected_date")
    n_rej = append_new(rejects, rejects_path, ["response_id", "element_index"], "polled_date")
    release(entries)
    log.info("%d position rows added, %d entries rejected", n_pos, n_rej)
    return CollectResult(n_pos, n_rej)


def collected_positions(spark: SparkSession, path: str, responses: DataFrame, active_routes: DataFrame) -> DataFrame:
    """The stored positions that come from the given responses."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:  # nothing stored under the path yet
        return spark.createDataFrame([], _POSITION_DDL)
    own = with_collected_date(realtime.positions_from_entries(realtime.vehicle_entries(responses, active_routes)))
    keys = ["collected_date", "position_id"]
    return stored.join(own.select(*keys), keys, "left_semi").select(*POSITION_COLUMNS)


_POSITION_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                          for f in TABLES["vehicle_positions"].fields)


def _collect(spark: SparkSession, root: str, active_routes: DataFrame) -> DataFrame:
    responses = response_scan(spark, f"{root.rstrip('/')}/siri_responses.parquet")
    pos_path = scoped_table_path(spark, root, "vehicle_positions_collected")
    rej_path = scoped_table_path(spark, root, "rejected_vehicles")
    collect_batch(responses, active_routes, pos_path, rej_path)
    return collected_positions(spark, pos_path, responses, active_routes)


def collect_positions(spark: SparkSession, root: str) -> DataFrame:
    """Collect every landed response of ``root``; return the positions that come from them."""
    return _collect(spark, root, Study(spark, root).active_routes)


def collect_stored_routes(spark: SparkSession, root: str, retired: Iterable[str] = RETIRED_ROUTES) -> DataFrame:
    """Retire routes in the stored ``routes`` table, then collect for those it still marks active."""
    return _collect(spark, root, active_route_ids(deactivate_routes(spark, root, retired)))


def rejected_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle entries of landed responses that cannot become positions, with the reason."""
    st = Study(spark, root)
    responses = response_scan(spark, f"{st.root}/siri_responses.parquet")
    return realtime.rejects_from_entries(realtime.vehicle_entries(responses, st.active_routes))


def poll_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct landed poll (failed, unparsable, no_vehicles, vehicles)."""
    st = Study(spark, root)
    return realtime.poll_outcomes(response_scan(spark, f"{st.root}/siri_responses.parquet"))


def conform_positions(spark: SparkSession, root: str) -> DataFrame:
    """Validate the position history and store it, rows that cannot be used under ``quarantined=true``.

    Returns every row with ``reject_reason`` (null when valid). The history is read and written once;
    the stored table is partitioned by ``quarantined`` and ``collected_date``.
    """
    shaped, _ = conform_table(Study(spark, root).positions, "vehicle_positions")
    classified = with_collected_date(shaped.withColumn("reject_reason", reject_reason()))
    stored = overwrite_table(classified.withColumn("quarantined", F.col("reject_reason").isNotNull()),
                             scoped_table_path(spark, root, "vehicle_positions_conformed"), ["quarantined", "collected_date"])
    return stored.select(*shaped.columns, "reject_reason")


def poll_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily poll outcomes per route, to tell failed collection from routes with no buses."""
    from headway.operators.monitoring import poll_outcome_summary as summarize

    st = Study(spark, root)
    return summarize(realtime.poll_outcomes(response_scan(spark, f"{st.root}/siri_responses.parquet")))
