"""Jobs over a folder of input tables.

Each public function takes ``(spark, root)``: ``root`` is a folder holding
one Parquet table per input (``gtfs_routes.parquet``, ``vehicle_positions.parquet``
and so on). Jobs that store tables write them under the session's warehouse
(``headway.warehouse`` or ``spark.sql.warehouse.dir``), one folder per input
root, and return the stored rows.
"""
