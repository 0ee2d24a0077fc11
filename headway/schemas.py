"""Stored table schemas and conformance.

Parquet reads make every column nullable, so REQUIRED columns are enforced
here: ``conform_table`` orders and casts a frame to the stored schema and
splits off rows missing a required value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def _s(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, D, B, L, TS = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.TimestampType()

# The eight stored tables; a False flag marks a REQUIRED column.
TABLES: dict[str, T.StructType] = {
    "routes": _s(("route_id", S, False), ("route_name", S, True), ("active", B, True)),
    "stops": _s(("stop_id", S, False), ("stop_name", S, True), ("borough", S, True),
                ("latitude", D, True), ("longitude", D, True), ("geometry", POINT, True)),
    "stop_routes": _s(("stop_id", S, False), ("route_id", S, False)),
    "vehicle_positions": _s(("position_id", S, True), ("route_id", S, True),
                            ("vehicle_id", S, True), ("latitude", D, True),
                            ("longitude", D, True), ("direction_ref", S, True),
                            ("next_stop_ref", S, True), ("bearing", D, True),
                            ("collected_at", TS, True)),
    "census_tracts": _s(("tract_id", S, True), ("median_income", D, True),
                        ("zero_vehicle_pct", D, True), ("housing_cost_burden_pct", D, True),
                        ("interborough_commute_pct", D, True), ("transit_dependent", B, True),
                        ("geometry", POLYGON, True)),
    "tract_nta": _s(("tract_id", S, False), ("nta_code", S, False), ("nta_name", S, True),
                    ("overlap_pct", D, True)),
    "proximity_scores": _s(("stop_id", S, True), ("subway_count", L, True),
                           ("school_count", L, True), ("fqhc_count", L, True),
                           ("library_count", L, True), ("park_count", L, True),
                           ("social_services_count", L, True), ("food_access_score", D, True),
                           ("composite_score", D, True)),
    "monitoring_log": _s(("checked_at", TS, True), ("check_type", S, True), ("route_id", S, True),
                         ("result", S, True), ("detail", S, True)),
}


def conform_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Cast and order ``df`` to the stored schema of ``table``.

    Returns ``(valid, rejected)``: rows with every REQUIRED column present,
    and the others. Columns missing from ``df`` become null; values that do
    not cast become null (``try_cast``).
    """
    schema = TABLES[table]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    shaped = df.select(*cols)
    required = [f.name for f in schema.fields if not f.nullable]
    if not required:
        return shaped, shaped.where(F.lit(False))
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return shaped.where(ok), shaped.where(~ok)
