"""Storing intermediate tables."""

from __future__ import annotations

import os
import time

from headway.session import materialize


def test_shuffled_data_goes_once_rows_are_stored(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[str]:
        return {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}

    before = shuffled()
    stored, _ = materialize(spark.range(100_000).selectExpr("id % 1000 as k").groupBy("k").count())
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 1000
