"""How many hosts and clicks the sliding detector's state holds after each batch."""

from __future__ import annotations

from burstguard.streaming.sliding import state_size


def test_hosts_stay_and_clicks_rise_and_fall(spark):
    labels = spark.createDataFrame(
        [("a", 1, 3), ("a", 1, 3), (None, 1, 1), ("b", 4, 2), ("a", 4, 1), (None, 5, 2)], "ip string, batch_id long, retained long"
    )
    batches = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (5,)], "batch_id long")
    found = sorted(map(tuple, state_size(labels, batches).collect()))
    assert found == [(0, 0, 0), (1, 2, 4), (3, 2, 4), (4, 3, 4), (5, 3, 5)]


def test_no_clicks(spark):
    none = spark.createDataFrame([], "ip string, batch_id long, retained long")
    assert state_size(none, none).count() == 0
