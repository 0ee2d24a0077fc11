"""headway: bus-service and transit-equity analytics on Apache Spark.

The package turns static GTFS timetables, landed SIRI vehicle-monitoring
responses and census and boundary layers into the tables of a bus-service
equity study, and runs the study's analyses (service frequency, walking access
to essential services, transit dependence, network redesign, stop communities
and data-quality checks) as DataFrame jobs.

Layout:

* ``functions``  column expressions (route ids, coordinates, distances, slots)
* ``sources``    readers for GTFS CSV feeds, GeoJSON, landed responses, tables
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      jobs that read a folder of tables, run operators and write
* ``streaming``  Structured Streaming forms of the collection and activity jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
