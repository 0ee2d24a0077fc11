"""Readers for the study's inputs."""

from headway.sources.geojson import amenity_scan, geojson_scan, point_scan
from headway.sources.gtfs import gtfs_feeds, gtfs_scan
from headway.sources.responses import response_scan
from headway.sources.tables import read_table

__all__ = ["amenity_scan", "geojson_scan", "point_scan", "gtfs_feeds", "gtfs_scan", "response_scan", "read_table"]
