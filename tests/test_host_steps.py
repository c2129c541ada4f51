"""The pass over sorted hosts: quiet hosts at once and busy ones one by one give the same steps.

All clicks are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from burstguard.rule import Rule
from burstguard.streaming import host_steps

ROWS = pa.schema(
    [("ip", pa.string()), ("batch_id", pa.int64()), ("times", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("is_bot", pa.bool_())]
)
RULE = Rule(min_clicks=6, window_ms=10, retention_ms=50)


def _rows(pick):
    for ip in [None, *map(str, range(60))]:
        if pick.random() < 0.5:
            yield ip, host_steps.SEED_BATCH, sorted(pick.sample(range(100), pick.randint(0, 3))), pick.random() < 0.5
        for batch in sorted(pick.sample(range(9), pick.randint(1, 4))):
            yield ip, batch, pick.sample(range(batch * 20, batch * 20 + 60), pick.randint(1, 3)), False


def _steps(batches):
    return sorted(tuple(map(str, row.values())) for batch in host_steps.walk_hosts(iter(batches), RULE) for row in batch.to_pylist())


def test_quiet_hosts_get_the_steps_of_a_walk(monkeypatch):
    pick = random.Random(5)
    for _ in range(10):
        rows = [dict(ip=ip, batch_id=b, times=t, counts=[pick.randint(1, 2) for _ in t], is_bot=bot) for ip, b, t, bot in _rows(pick)]
        whole = pa.RecordBatch.from_pylist(rows, ROWS)
        batches = [whole.slice(k, 40) for k in range(0, whole.num_rows, 40)]
        assert any(host_steps.quiet_rows(batch, RULE).any() for batch in batches)
        together = _steps(batches)
        with monkeypatch.context() as one_by_one:
            one_by_one.setattr(host_steps, "quiet_rows", lambda batch, rule: np.zeros(batch.num_rows, bool))
            assert together == _steps(batches)
