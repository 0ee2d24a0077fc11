"""Every job with a reference statement returns exactly its rows."""

from __future__ import annotations

import pytest

from headway.plans import access, collection, communities, equity, health, network, service, streams
from headway.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = {
    "select_routes": network.select_routes,
    "build_routes": network.build_routes,
    "build_stop_routes": network.build_stop_routes,
    "build_stops": network.build_stops,
    "refresh_network": network.refresh_network,
    "route_stop_counts": network.route_stop_counts,
    "deactivate_routes": network.deactivate_routes,
    "network_diff": network.network_diff,
    "collect_positions": collection.collect_positions,
    "rejected_vehicles": collection.rejected_vehicles,
    "poll_outcomes": collection.poll_outcomes,
    "poll_outcome_summary": collection.poll_outcome_summary,
    "conform_positions": collection.conform_positions,
    "stream_positions": streams.stream_positions,
    "stream_route_activity": streams.stream_route_activity,
    "route_vehicle_counts": service.route_vehicle_counts,
    "route_activity": service.route_activity,
    "network_activity": service.network_activity,
    "direction_frequency": service.direction_frequency,
    "stop_frequency": service.stop_frequency,
    "route_service_tiers": service.route_service_tiers,
    "stop_service_tiers": service.stop_service_tiers,
    "tier_slice": service.tier_slice,
    "hourly_service_profile": service.hourly_service_profile,
    "latest_vehicle_positions": service.latest_vehicle_positions,
    "dedup_positions": service.dedup_positions,
    "stop_amenity_pairs": access.stop_amenity_pairs,
    "amenity_counts": access.amenity_counts,
    "stop_tracts": access.stop_tracts,
    "stop_food_access": access.stop_food_access,
    "build_proximity_scores": access.build_proximity_scores,
    "equal_weight_score": access.equal_weight_score,
    "amenity_distribution": access.amenity_distribution,
    "acs_rates": equity.acs_rates,
    "transit_dependent": equity.transit_dependent,
    "build_census_tracts": equity.build_census_tracts,
    "equity_overlay": equity.equity_overlay,
    "underserved_concentration": equity.underserved_concentration,
    "tract_stop_service": equity.tract_stop_service,
    "dependent_stop_service_gaps": equity.dependent_stop_service_gaps,
    "recommendations": equity.recommendations,
    "check_row_count": health.check_row_count,
    "check_gaps": health.check_gaps,
    "check_schema": health.check_schema,
    "monitoring_log": health.monitoring_log,
    "stop_graph": communities.stop_graph,
    "stop_pairs_within": access.stop_pairs_within,
    "bus_access_times": access.bus_access_times,
    "scheduled_headways": service.scheduled_headways,
    "service_delivery": service.service_delivery,
    "route_headway_profile": service.route_headway_profile,
    "redesign_stop_frequency": service.redesign_stop_frequency,
    "redesign_equity_effect": equity.redesign_equity_effect,
    "collect_stored_routes": collection.collect_stored_routes,
    "stream_poll_outcomes": streams.stream_poll_outcomes,
}

SQL = reference_sql()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, folder):
    root = data_dir(folder)
    assert_same(JOBS[name](spark, root), duck(root), SQL[name])
