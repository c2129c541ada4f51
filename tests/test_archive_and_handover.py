"""The archive of labelled clicks, the change of detectors, and the forecast of bans.

All clicks, messages and commits are made up for the tests.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime

from reference_model import sliding_verdict

from burstguard.plans.forecast import FEATURES, forecast, host_progress
from burstguard.plans.offsets import split_at_commits
from burstguard.streaming import archive, handover
from burstguard.streaming.layers import epoch_folder
from burstguard.streaming.sliding import HOSTS_SCHEMA

HOUR = archive.HOUR_MS


def _labels(pick, epoch):
    """Clicks of the hour of the micro-batch, some late ones and one repeated."""
    rows = [(f"{epoch}-{n}", "click", pick.choice(["x", None]), (epoch - pick.choice([0, 0, 0, 1, 5])) * HOUR // 2 + n, "u", epoch, n % 3 == 0) for n in range(8)]
    return [*rows, rows[0]]


def test_archive_holds_each_click_once(spark, tmp_path):
    pick, sink, root, want = random.Random(3), str(tmp_path / "sink"), str(tmp_path / "archive"), Counter()
    hours = archive.HourArchive(spark, sink, root, every=2, most_parts=2)
    for epoch in range(9):
        rows = _labels(pick, epoch)
        labels = spark.createDataFrame(rows, archive.ARCHIVED)
        for _ in range(1 + (epoch == 4)):  # one micro-batch is done twice
            labels.write.mode("overwrite").parquet(epoch_folder(sink, epoch))
            hours.take(labels, epoch)
        want.update((*row, row[3] // HOUR * HOUR) for row in rows)
        if epoch == 5:  # the service restarts
            hours = archive.HourArchive(spark, sink, root, every=2, most_parts=2)
        archived = Counter(map(tuple, hours.clicks().collect()))
        assert archived == Counter({row: n for row, n in want.items() if row[5] < epoch // 2 * 2})
    for _ in range(2):
        hours.archive()
        assert Counter(map(tuple, hours.clicks().collect())) == want
    assert {int(p.name[6:]) for p in (tmp_path / "sink").glob("epoch=*")} == {4, 5}  # those of the run before
    named = spark.read.parquet(f"{root}/catalogue")
    newest = named.where(named["written"] == named.agg({"written": "max"}).first()[0])
    assert max(r["count"] for r in newest.groupBy("hour_start").count().collect()) <= 2


def test_a_run_that_dies_before_its_catalogue_changes_nothing(spark, tmp_path):
    pick, sink, root = random.Random(4), str(tmp_path / "sink"), str(tmp_path / "archive")
    rows = [_labels(pick, epoch) for epoch in range(2)]
    hours = archive.HourArchive(spark, sink, root)
    for epoch, some in enumerate(rows):
        spark.createDataFrame(some, archive.ARCHIVED).write.parquet(epoch_folder(sink, epoch))
        if epoch == 0:
            hours.archive()
    stray = spark.createDataFrame([(*row, 0) for row in rows[1]], f"{archive.ARCHIVED}, hour_start bigint")
    stray.write.partitionBy("hour_start").parquet(f"{root}/clicks/run=1")
    assert hours.clicks().count() == len(rows[0])
    hours.archive()
    got = Counter(map(tuple, hours.clicks().drop("hour_start").collect()))
    assert got == Counter(rows[0] + rows[1])


def test_empty_archive(spark, tmp_path):
    hours = archive.HourArchive(spark, str(tmp_path / "sink"), str(tmp_path / "archive"))
    hours.archive()
    assert archive.clicks_by_hour(hours.clicks()).collect() == []


def test_stopped_detector_becomes_a_state_table(spark, tmp_path):
    burst = [700_000 + 400 * n for n in range(12)]
    hosts = {"calm": ([5, 9], [1, 2]), "bot": (burst, [2] * 12), None: ([1], [3])}
    frame = spark.createDataFrame([(ip, times, counts, False) for ip, (times, counts) in hosts.items()], HOSTS_SCHEMA)
    table = {r.ip: json.loads(r.state_json) for r in handover.hand_over(frame, str(tmp_path / "table")).collect()}
    assert table.keys() == hosts.keys()
    for ip, (times, counts) in hosts.items():
        clicks = [t for t, n in zip(times, counts) for _ in range(n)]
        is_bot, detection, _ = sliding_verdict(clicks)
        assert table[ip] == {"recentClicks": clicks, "botDetection": {"isBot": is_bot, "detectionTime": detection}}


def test_messages_split_at_the_commits_in_force(spark):
    at = lambda minute: datetime(2025, 1, 1, 0, minute)
    commits = [
        ("g", "a", 0, 9, at(1)), ("g", "a", 0, 3, at(2)), ("g", "a", 0, 2, at(2)),  # set back; a tie goes to the larger offset
        ("g", "b", 0, 1, at(1)), ("other", "a", 1, 5, at(1)),
    ]
    commits = spark.createDataFrame(commits, "group_id string, topic string, kafka_partition int, committed_offset long, commit_time timestamp")
    places = [(topic, part, offset) for topic in "ab" for part in (0, 1) for offset in range(5)]
    messages = spark.createDataFrame(places, "topic string, kafka_partition int, kafka_offset long")
    old, new = (sorted(map(tuple, part.collect())) for part in split_at_commits(messages, commits, "g"))
    assert old == [("a", 0, 0), ("a", 0, 1), ("a", 0, 2), ("b", 0, 0)]
    assert new == [("a", 0, 3), ("a", 0, 4), ("b", 0, 1), ("b", 0, 2), ("b", 0, 3), ("b", 0, 4)]


def _growing_hosts(batches):
    """Hosts with a click per batch; every third one speeds up before its burst, again and again."""
    rows = []
    for host in range(12):
        for batch in range(batches):
            phase = (batch + 7 * host) % 150
            n = (4 if phase > 130 else 1) if host % 3 == 0 else 1
            n = 25 if host % 3 == 0 and phase == 149 else n
            rows += [(f"h{host}", batch * 10_000 + 100 * k, batch) for k in range(n)]
    return rows


def test_forecast_uses_only_the_past_and_ranks_coming_bans_first(spark):
    rows, schema = _growing_hosts(600), "ip string, event_time long, batch_id long"
    progress = host_progress(spark.createDataFrame(rows, schema))
    known = host_progress(spark.createDataFrame([r for r in rows if r[2] <= 200], schema))
    seen = ["ip", "batch_id", "is_bot", *FEATURES]
    assert Counter(map(tuple, progress.where("batch_id <= 200").select(*seen).collect())) == Counter(map(tuple, known.select(*seen).collect()))

    flagged = {(r.ip, r.batch_id) for r in progress.where("is_bot").collect()}
    scored = forecast(progress.where("not is_bot"), 300).where("batch_id > 300").collect()
    assert flagged and all(r.soon_banned == any((r.ip, r.batch_id + k) in flagged for k in range(1, 61)) for r in scored)
    soon, others = ([r for r in scored if r.soon_banned == kind] for kind in (True, False))
    assert all(0 <= r.score <= 1 for r in scored)
    better = sum((s.score > o.score) + (s.score == o.score) / 2 for s in soon for o in others) / (len(soon) * len(others))
    by_clicks = sum((s.clicks > o.clicks) + (s.clicks == o.clicks) / 2 for s in soon for o in others) / (len(soon) * len(others))
    assert better > max(0.8, by_clicks)


def test_forecast_without_bans_to_learn_from(spark):
    clicks = spark.createDataFrame([("a", 1, 0), ("a", None, 1), (None, 2, 5)], "ip string, event_time long, batch_id long")
    scores = forecast(host_progress(clicks), 2.5).select("ip", "batch_id", "soon_banned", "score").collect()
    assert sorted(map(tuple, scores), key=str) == sorted([("a", 0, False, 1 / 21), (None, 5, False, 1 / 21)], key=str)
