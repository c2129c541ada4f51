"""Steps over all clicks sort only what they need, so that a task's memory stays small.

All clicks and messages are made up for the tests.
"""

from __future__ import annotations

import json

from burstguard.operators import sliding


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_batch_verdicts_reduce_the_histogram_without_sorting_it(spark):
    rows = [("a", 1_000 + t, t // 10, 1) for t in range(25)] + [("a", 700_000, 7, 1), (None, 5, 1, 20)]
    verdicts = sliding.batch_verdicts(spark.createDataFrame(rows, "ip string, event_time long, batch_id long, n long"))
    assert "SortAggregate" not in _plan(verdicts)
    assert sorted(map(tuple, verdicts.collect()), key=str) == [
        ("a", 0, 1_009, False, None), ("a", 1, 1_019, True, 1_019), ("a", 2, 1_024, True, 1_024), ("a", 7, 700_000, False, None),
        (None, 1, 5, True, 5),
    ]
