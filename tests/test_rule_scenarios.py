"""Detection scenarios: each case on its own hosts, a day after the previous case.

``n@x`` is n clicks by the case's bot host at case start + x ms; ``other@x`` one
click by a fresh host; ``;`` separates arrival batches.  Expected values follow
the rule's definition (20 clicks in a closed 10 s span, 10 min retention and
watermark).  Cases sit a day apart, so one case's clicks never reach another's
watermark or retention, and a single job checks them all.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from burstguard.operators import asof, sliding, tumbling

T0 = 1704067200000
DAY = 86_400_000

# name: (batches, sliding per batch [(flag, detection offset)], tumbling per batch (flag or None = no rows))
CASES = {
    "S1": ("other@0 ; other@1000 ; other@2000", [None, None, None], [None, None, None]),
    "S2": ("20@0, other@0", [(True, 0)], [True]),
    "S3": ("10@0 ; 10@3000", [(False, None), (True, 3000)], [False, True]),
    "S4": ("10@0 ; 10@15000", [(False, None), (False, None)], [False, False]),
    "S5": ("1@5000, 9@0, other@420000 ; 10@5000, other@420000", [(False, None), (True, 5000)], [False, True]),
    "S6": ("1@660000, 25@0", [(False, None)], [False]),
    "S7": ("1@720000 ; 20@0", [(False, None), (False, None)], [False, None]),
    "S8": ("20@0 ; 1@660000", [(True, 0), (False, None)], [True, False]),
    "S9": ("20@0 ; 1@540000", [(True, 0), (True, 0)], [True, True]),
    "E1": ("19@0", [(False, None)], [False]),
    "E2": ("10@0, 10@10000", [(True, 10000)], [False]),
    "E3": ("10@0, 10@10001", [(False, None)], [False]),
    "E4": ("10@9000 ; 10@12000", [(False, None), (True, 12000)], [False, False]),
    "E5": ("20@0 ; 1@599999", [(True, 0), (True, 0)], [True, True]),
    "E6": ("20@0 ; 1@600000", [(True, 0), (False, None)], [True, False]),
    "E7": ("10@0, 10@5000 ; 1@600000", [(True, 5000), (True, 5000)], [True, True]),
    "E8": ("10@0, 10@5000 ; 1@600001", [(True, 5000), (False, None)], [True, True]),
    "E9": ("20@0, 1@600000", [(False, None)], [False]),
    "E10": ("1@600000 ; 1@0, 1@1", [(False, None), (False, None)], [False, False]),
    "E11": ("other@720000 ; 20@0", [None, (True, 0)], [None, None]),
    "E12": ("1@0, 20@300000", [(True, 300000)], [True]),
}


def build_rows():
    rows, bots = [], {}
    for k, (name, (spec, _, _)) in enumerate(sorted(CASES.items())):
        start = T0 + k * DAY
        bots[name] = (f"198.18.{k}.1", start, k)
        others = 0
        for b, batch in enumerate(spec.split(";")):
            batch_id = k * 1000 + b
            for item in batch.split(","):
                who, at = item.strip().split("@")
                if who == "other":
                    others += 1
                    ip, count = f"198.19.{k}.{others}", 1
                else:
                    ip, count = bots[name][0], int(who)
                for i in range(count):
                    rows.append((f"{name}-{b}-{ip}-{at}-{i}", "click", ip, start + int(at), "http://ads.example/", batch_id))
    return rows, bots


@pytest.fixture(scope="module")
def clicks(spark):
    rows, bots = build_rows()
    df = spark.createDataFrame(rows, "id string, type string, ip string, event_time bigint, url string, batch_id bigint")
    return df, bots


def per_batch(result, bots, with_detection):
    got = defaultdict(set)
    by_ip = {ip: (name, start, k) for name, (ip, start, k) in bots.items()}
    others = defaultdict(set)
    for r in result:
        if r.ip in by_ip:
            name, start, k = by_ip[r.ip]
            det = None if not with_detection or r.detection_time is None else r.detection_time - start
            got[(name, r.batch_id - k * 1000)].add((r.is_bot, det) if with_detection else r.is_bot)
        else:
            others[r.ip].add(r.is_bot)
    return got, others


def test_sliding_scenarios(clicks):
    df, bots = clicks
    got, others = per_batch(sliding.sliding_labels(df).collect(), bots, True)
    assert all(flags == {False} for flags in others.values())
    for name, (_, expected, _) in CASES.items():
        for b, want in enumerate(expected):
            assert got.get((name, b), {None}) == {want}, (name, b, got.get((name, b)))


def test_tumbling_scenarios(clicks):
    df, bots = clicks
    got, others = per_batch(tumbling.tumbling_labels(df).collect(), bots, False)
    assert all(flags == {False} for flags in others.values())
    for name, (_, _, expected) in CASES.items():
        for b, want in enumerate(expected):
            assert got.get((name, b), {None}) == {want}, (name, b, got.get((name, b)))


def test_late_rows_dropped_by_watermark(clicks):
    df, bots = clicks
    kept = tumbling.on_time_clicks(df).collect()
    ip, start, k = bots["E10"]
    times = sorted(r.event_time - start for r in kept if r.ip == ip)
    assert times == [1, 600000]
    assert sum(1 for r in kept if r.ip == bots["E12"][0]) == 21


def test_whole_history_matches_single_batch_verdict(clicks):
    df, bots = clicks
    whole = {r.ip: (r.is_bot, r.detection_time) for r in sliding.detect_whole_history(df).collect()}
    ip, start, _ = bots["E12"]
    assert whole[ip] == (True, start + 300000)
    ip, start, _ = bots["E9"]
    assert whole[ip] == (False, None)


def test_asof_labels_follow_event_time(clicks):
    df, bots = clicks
    labels = asof.asof_labels(df).collect()
    ip, start, _ = bots["S2"]
    assert {r.is_bot for r in labels if r.ip == ip} == {True}
    ip, start, _ = bots["S8"]
    late = [r for r in labels if r.ip == ip and r.event_time == start + 660000]
    assert late and not late[0].is_bot
    ip, start, _ = bots["E12"]
    first = [r for r in labels if r.ip == ip and r.event_time == start]
    assert first and not first[0].is_bot
