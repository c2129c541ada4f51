"""State that streams keep: layered tables, seen offsets, sessions, and the clicks after a ban.

All clicks and messages are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T
from burstguard.operators.asof import bans_at
from burstguard.operators.sliding import sliding_labels
from burstguard.streaming import sliding
from burstguard.streaming.after_ban import BanFollower
from burstguard.streaming.deliveries import first_deliveries, in_blocks, seen_offsets, with_offsets
from burstguard.streaming.layers import LayeredTable
from burstguard.streaming.sessions import SessionTables

NUMBERS = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.LongType())])
PARTS = [("a", 0), ("a", 1), ("b", 1)]  # topics and partitions
CLICKS = "id string, ip string, event_time long, url string, batch_id long"


def test_layers_hold_the_newest_rows_after_retries_and_folding(spark, tmp_path):
    pick, want = random.Random(1), {"a": 0, None: 0}
    frame = lambda rows: spark.createDataFrame(list(rows), NUMBERS)
    table = LayeredTable(spark, str(tmp_path), NUMBERS, ["name"], frame(want.items()), fold_every=2, buckets=4)
    for epoch in range(7):
        new = {pick.choice(["a", "b", "c", None]): epoch for _ in range(2)}
        for rows in ({"a": -1, "d": -1}, new):  # the first try dies after its write and leaves other rows
            table.begin(epoch)
            before = dict(table.before(epoch).collect())
            assert before == want
            some = dict(table.before(epoch, frame([("a", 0)])).collect())
            assert some.items() <= want.items() and some["a"] == want["a"]
            table.change(frame(rows.items()), epoch)
        want |= new
        assert dict(table.now().collect()) == want
    layers = {p.parent.name + "/" + p.name for p in tmp_path.glob("*/epoch=*")}
    assert len(layers) <= 2 + 2 * 2


def test_seen_offsets_are_a_few_ranges(spark, tmp_path):
    seen = seen_offsets(spark, str(tmp_path))
    deliveries = [[*range(0, 50), *range(80, 100), 3, 3], [*range(40, 85), 99_999, 100_000], [0, 60, 100, 100_000, 250_000]]
    passed = Counter()
    for epoch, offsets in enumerate(deliveries):
        messages = spark.createDataFrame([(t, p, o) for o in offsets for t, p in PARTS], "topic string, kafka_partition int, kafka_offset long")
        seen.begin(epoch)
        known = seen.before(epoch, in_blocks(messages))
        fresh = first_deliveries(messages, known)
        passed.update(map(tuple, fresh.collect()))
        seen.change(with_offsets(known, fresh), epoch)
    assert passed == Counter((t, p, o) for o in set(sum(deliveries, [])) for t, p in PARTS)
    ranges = {(r.block): [tuple(x) for x in r.ranges] for r in seen.now().where("topic = 'a' and kafka_partition = 1").collect()}
    assert ranges == {0: [(0, 100), (99_999, 99_999)], 1: [(100_000, 100_000)], 2: [(250_000, 250_000)]}


def _clicks(pick, batches=12):
    """Clicks of a few hosts in bursts and pauses, many of them late."""
    rows = []
    for ip in ["x", "y", None]:
        at = 0
        for n in range(260):
            at += pick.choice([100, 400, 400, 400, 900, 599_999, 600_000, 600_001] if n % 60 > 40 else [100, 300, 500])
            rows.append((f"{ip}-{n}", ip, at, pick.choice(["u", "v", None]), min(batches - 1, at // 700_000 + pick.choice([0, 0, 0, 2]))))
    return [*rows, *rows[:5], ("none", "x", None, "u", 1)]


def _run(spark, rows, take):
    """Pass the rows on in micro-batches of three arrival batches."""
    for epoch in range(4):
        take(spark.createDataFrame([r for r in rows if r[4] // 3 == epoch], CLICKS), epoch)


def test_sessions_equal_a_walk_over_all_clicks(spark, tmp_path):
    rows, want = _clicks(random.Random(2)), []
    hosts = defaultdict(list)
    for _, ip, at, url, _ in rows:
        if at is not None:
            hosts[ip].append((at, url or ""))
    for ip, clicks in hosts.items():
        runs = []
        for click in sorted(clicks):
            if not runs or click[0] > runs[-1][-1][0] + 600_000:
                runs.append([])
            runs[-1].append(click)
        want += [(ip, run[0][0], run[-1][0], len(run), len({u for _, u in run if u})) for run in runs]
    tables = SessionTables(spark, str(tmp_path))
    _run(spark, rows, tables.take)
    assert Counter(map(tuple, tables.now().collect())) == Counter(want)


def _verdict(times, at):
    """Detection time of the latest burst among the clicks up to ``at``, or None."""
    kept = sorted(t for t in times if at - 600_000 <= t <= at)
    for start in reversed(kept):
        span = [t for t in kept if start <= t <= start + 10_000]
        if len(span) >= 20:
            return span[-1] if span[-1] > at - 600_000 else None
    return None


def test_clicks_after_a_ban_equal_a_walk_through_the_batches(spark, tmp_path):
    rows = _clicks(random.Random(3))
    want, seen, flagged, bans = Counter(), defaultdict(list), defaultdict(bool), []
    for batch in range(12):
        now = [r for r in rows if r[4] == batch and r[2] is not None]
        for id_, ip, at, url, _ in now:
            want.update((*ban, id_, at, url, batch) for ban in bans if ban[0] == ip and ban[2] < at <= ban[2] + 600_000)
            seen[ip].append(at)
        for ip in {r[1] for r in now}:
            detection = _verdict(seen[ip], max(seen[ip]))
            if detection is not None and not flagged[ip]:
                bans.append((ip, batch, detection))
            flagged[ip] = detection is not None
    want.update((*ban, None, None, None, None) for ban in bans if not any(w[:3] == ban for w in want))
    follower, hosts = BanFollower(spark, f"{tmp_path}/bans"), sliding.host_table(spark, str(tmp_path))

    def take(batch, epoch):
        hosts.begin(epoch)
        timed = batch.where("event_time is not null")
        steps = sliding.host_steps(timed, hosts.before(epoch, timed))
        labels = timed.join(steps.drop("times", "counts").withColumnsRenamed({"ip": "host", "batch_id": "b"}), F.expr("ip <=> host and batch_id = b")).drop("host", "b")
        follower.take(labels, epoch)
        hosts.change(steps.where("times is not null"), epoch)

    _run(spark, rows, take)
    assert bans and Counter(map(tuple, follower.found().collect())) == want


def test_bans_at_any_moment_equal_brute_force(spark):
    pick = random.Random(4)
    rows = _clicks(pick)
    moments = [(ip, pick.choice(rows[:700])[2] + pick.choice([-1, 0, 1, 9_999, 599_999, 600_000])) for ip in ("x", "y", "z") for _ in range(300)]
    times = defaultdict(list)
    for _, ip, at, _, _ in rows:
        if at is not None:
            times[ip].append(at)
    want = {(ip, at, d) for ip, at in moments if (d := _verdict(times[ip], at)) is not None}
    found = bans_at(spark.createDataFrame(rows, CLICKS), spark.createDataFrame(moments, "ip string, at long")).collect()
    assert want and sorted(map(tuple, found)) == sorted(want)
