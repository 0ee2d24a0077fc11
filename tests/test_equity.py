"""Census rates, transit dependence and tract-neighbourhood overlap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from headway.operators import equity
from headway.plans import equity as equity_jobs
from tests.conftest import data_dir


def test_transit_dependence_three_valued(spark):
    rates = spark.createDataFrame(
        [("a", 79_999.0, 50.0, 31.0), ("b", 80_000.0, 50.0, 31.0), ("c", 79_999.0, 50.0, 30.0),
         ("d", None, 50.0, 31.0), ("e", 79_999.0, 1.0, None)],
        "tract_id string, median_income double, zero_vehicle_pct double, housing_cost_burden_pct double")
    got = {r.tract_id: r.transit_dependent
           for r in equity.transit_dependent(rates, 100_000.0, zero_vehicle_min=10.0).collect()}
    assert got == {"a": True, "b": False, "c": False, "d": None, "e": False}


def test_rates_null_on_zero_denominators(spark):
    tracts = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "tract_id string")
    counts = spark.createDataFrame(
        [("t1", 50_000.0, 200, 50, 100, 0, 0), ("t2", None, 0, 0, 0, 10, 5), ("t9", 1.0, 1, 1, 1, 1, 1)],
        "tract_id string, median_income double, households long, zero_vehicle long, cost_burdened long, "
        "workers long, interborough long")
    got = {r.tract_id: tuple(r[1:]) for r in equity.acs_rates(tracts, counts).collect()}
    assert got == {"t1": (50_000.0, 25.0, 50.0, None), "t2": (None, None, None, 50.0),
                   "t3": (None, None, None, None)}


def test_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert equity.median_of(df, "x") == 2.5


@pytest.fixture(scope="module")
def bridge(spark):
    return equity_jobs.build_tract_nta(spark, data_dir("sf0.01")).cache()


def test_overlap_laws(spark, bridge):
    rows = bridge.collect()
    assert rows and all(0 < r.overlap_pct <= 1 for r in rows)
    sums = bridge.groupBy("tract_id").agg(F.sum("overlap_pct").alias("s")).collect()
    assert all(r.s <= 1 + 1e-9 for r in sums)
    assert max(r.s for r in sums) == pytest.approx(1.0)


def test_rollup_weights(spark):
    bridge = spark.createDataFrame([("t1", "n1", "N", 0.5), ("t2", "n1", "N", 1.0), ("t3", "n2", "M", 1.0)],
                                   "tract_id string, nta_code string, nta_name string, overlap_pct double")
    tracts = spark.createDataFrame(
        [("t1", 10.0, 20.0, 30.0, None), ("t2", 40.0, None, 60.0, None), ("t3", None, None, None, None)],
        "tract_id string, median_income double, zero_vehicle_pct double, "
        "housing_cost_burden_pct double, interborough_commute_pct double")
    counts = spark.createDataFrame([("t1", 100, 10), ("t2", 50, 20)],
                                   "tract_id string, households long, workers long")
    got = {r.nta_code: r for r in equity.nta_rollup(bridge, tracts, counts).collect()}
    n1 = got["n1"]
    assert n1.median_income == pytest.approx((0.5 * 10 + 40) / 1.5)
    assert n1.zero_vehicle_pct == pytest.approx(20.0)
    assert n1.interborough_commute_pct is None
    assert n1.households == pytest.approx(100.0) and n1.workers == pytest.approx(25.0)
    assert got["n2"].households == 0.0 and got["n2"].median_income is None
