"""Structured Streaming forms of the collection and activity jobs."""

from headway.streaming.activity import stream_route_activity, stored_route_activity
from headway.streaming.positions import stream_positions

__all__ = ["stream_positions", "stream_route_activity", "stored_route_activity"]
