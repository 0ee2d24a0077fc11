"""Column expressions shared by the operators."""

from headway.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    make_point,
    parse_coordinate,
    polygon_edges,
    valid_coordinate,
)
from headway.functions.routes import (
    NYCT_AGENCY,
    SHUTTLE_ROUTES,
    is_study_route,
    qualify_route_id,
)
from headway.functions.text import strip_space
from headway.functions.time import SLOT_SECONDS, quarter_hour_slot

__all__ = [
    "EARTH_RADIUS_M", "haversine_m", "make_point", "parse_coordinate", "polygon_edges",
    "valid_coordinate", "NYCT_AGENCY", "SHUTTLE_ROUTES", "is_study_route", "qualify_route_id",
    "strip_space", "SLOT_SECONDS", "quarter_hour_slot",
]
