"""Route selection and live-feed route ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shuttle routes left out of the study, by bare GTFS route id.
SHUTTLE_ROUTES = ("Q92", "Q93", "Q96", "Q97", "Q107", "Q108", "Q109", "Q121")

# The live feed names a route "<agency prefix>_<route id>": routes of this agency
# keep the agency name as prefix, every other agency's routes (including rows
# with no agency) use OTHER_PREFIX.
NYCT_AGENCY = "MTA NYCT"
NYCT_PREFIX = "MTA NYCT_"
OTHER_PREFIX = "MTABC_"

# Study routes are those whose bare id starts with this letter (case-sensitive).
STUDY_PREFIX = "Q"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_study_route(route_id: Column | str = "route_id", prefix: str = STUDY_PREFIX,
                   excluded: Iterable[str] = SHUTTLE_ROUTES) -> Column:
    """True for a bare route id that starts with ``prefix`` and is not excluded.

    ``startswith`` is case-sensitive and does no trimming, and unlike a regular
    expression it can be pushed down to the Parquet scan.
    """
    rid = _c(route_id)
    return rid.startswith(prefix) & ~rid.isin(list(excluded))


def qualify_route_id(agency_id: Column | str = "agency_id",
                     route_id: Column | str = "route_id") -> Column:
    """Live-feed route id: agency prefix + bare id. A null agency takes OTHER_PREFIX."""
    prefix = F.when(_c(agency_id) == NYCT_AGENCY, F.lit(NYCT_PREFIX)).otherwise(F.lit(OTHER_PREFIX))
    return F.concat(prefix, _c(route_id))
