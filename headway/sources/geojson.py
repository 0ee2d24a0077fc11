"""GeoJSON feature collections as rows of properties with polygons or points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schemas import POLYGON

_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])


def _features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature. Files with a feature to a line, as most exports have, are read by many tasks."""
    line = F.rtrim(F.col("value"))
    feature = F.from_json(F.when(line.endswith(","), F.expr("substr(rtrim(value), 1, length(rtrim(value)) - 1)")).otherwise(line), _FEATURE)
    lines = spark.read.text(path).select("value", feature.alias("feature"))
    alone = F.coalesce(F.col("feature.type") == "Feature", F.lit(False))
    if lines.where(F.col("value").rlike(r'"Feature"|"features"\s*:\s*\[\s*\{') & ~alone).isEmpty():
        return lines.where(alone).select("feature.*")
    collection = T.StructType([T.StructField("features", T.ArrayType(_FEATURE))])
    return spark.read.schema(collection).option("multiLine", True).json(path).select(F.inline("features"))


def point_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of point files: ``properties map<string,string>``, ``longitude``, ``latitude``.

    Features without a point keep their row, with null coordinates.
    """
    point = F.when(F.col("geometry.type") == "Point", F.from_json("geometry.coordinates", T.ArrayType(T.DoubleType())))
    return _features(spark, path).select("properties", F.get(point, F.lit(0)).alias("longitude"), F.get(point, F.lit(1)).alias("latitude"))


def amenity_scan(spark: SparkSession, path: str) -> DataFrame:
    """Essential-service locations from point files whose properties name and classify each place."""
    p = F.col("properties")
    return point_scan(spark, path).select(
        p["amenity_id"].cast("bigint").alias("amenity_id"), p["kind"].alias("kind"), p["name"].alias("name"),
        "latitude", "longitude", p["source"].alias("source"))


def geojson_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: ``properties map<string,string>``,
    ``geometry_type`` and ``geometry`` as ``array<array<array<array<double>>>>``
    (a Polygon becomes a one-part MultiPolygon).

    Coordinates are read as raw JSON text first and decoded per geometry
    type, since the nesting depth depends on the type.
    """
    feats = _features(spark, path)
    coords = F.col("geometry.coordinates")
    gtype = F.col("geometry.type")
    geometry = (F.when(gtype == "MultiPolygon", F.from_json(coords, POLYGON))
                .when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON.elementType))))
    return feats.select("properties", gtype.alias("geometry_type"), geometry.alias("geometry"))
