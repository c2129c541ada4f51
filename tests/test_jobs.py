"""Whole jobs over the small tables against plain Python.

Covers stored host states, exports, event-time labels, ingest and approximate reports.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest
from reference_model import sliding_verdict

from burstguard.plans import bursts, detection
from burstguard.sources.tables import read_click_log, read_click_messages, read_host_states

WHOLE = re.compile(r"-?[0-9]+")
KEPT = 600_000  # retention of clicks and bans, in milliseconds


def _integer(value):
    if isinstance(value, str):
        value = int(value) if WHOLE.fullmatch(value) else None
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _decoded(text):
    """(times, flag, detection time) of a stored state, or None."""
    try:
        state = json.loads(text)
        times, ban = [_integer(t) for t in state["recentClicks"]], state["botDetection"]
        detection = ban.get("detectionTime")
    except (ValueError, KeyError, TypeError, AttributeError):
        return None
    good = isinstance(state["recentClicks"], list) and None not in times and type(ban.get("isBot")) is bool
    return (sorted(times), ban["isBot"], detection) if good and (detection is None or type(detection) is int) else None


def _encoded(times, is_bot, detection):
    return json.dumps({"recentClicks": times, "botDetection": {"isBot": is_bot, "detectionTime": detection}}, separators=(",", ":"))


def _maintained(states):
    """Decodable states with aged-out bans lifted, without empty unflagged ones."""
    out = {}
    for ip, text in states.items():
        if (state := _decoded(text)) is not None:
            times, is_bot, detection = state
            if is_bot and times and detection is not None and detection <= times[-1] - KEPT:
                is_bot, detection = False, None
            if is_bot or times:
                out[ip] = (times, is_bot, detection)
    return out


def _message(text):
    """(ip, event_time) of a strictly valid message, or None."""
    try:
        m = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(m, dict) or not all(isinstance(m.get(k), str) for k in ("type", "ip", "url")):
        return None
    at = _integer(m.get("event_time"))
    return None if at is None else (m["ip"], at)


def _valid(spark, folder):
    """Valid messages by position."""
    rows = read_click_messages(spark, folder).select("kafka_partition", "kafka_offset", "value").collect()
    return {(r.kafka_partition, r.kafka_offset): m for r in rows if (m := _message(r.value)) is not None}


@pytest.fixture(params=["small", "odd"])
def states(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, dict(read_host_states(spark, folder).collect())


def test_labels_as_of_each_click(spark, small):
    clicks = [r for r in read_click_log(spark, small).collect() if r.event_time is not None]
    times = defaultdict(list)
    for r in clicks:
        times[r.ip].append(r.event_time)
    verdict = lambda r: sliding_verdict([t for t in times[r.ip] if r.event_time - KEPT <= t <= r.event_time])[:2]
    want = Counter((r.id, r.event_time, *verdict(r)) for r in clicks)
    found = detection.label_clicks_asof(spark, small).select("id", "event_time", "is_bot", "detection_time")
    assert Counter(map(tuple, found.collect())) == want


def test_messages_of_banned_hosts(spark, odd):
    times = defaultdict(list)
    for r in read_click_log(spark, odd).where("ip is not null and event_time is not null").collect():
        times[r.ip].append(r.event_time)

    def detection_at(ip, at):
        kept = sorted(t for t in times[ip] if at - KEPT <= t <= at)
        spans = ([t for t in kept if a <= t <= a + 10_000] for a in reversed(kept))
        last = next((span[-1] for span in spans if len(span) >= 20), None)
        return last if last is not None and last > at - KEPT else None

    want = {(*place, ip, at, d) for place, (ip, at) in _valid(spark, odd).items() if (d := detection_at(ip, at)) is not None}
    found = bursts.blocked_messages(spark, odd).drop("topic").collect()
    assert want and Counter(map(tuple, found)) == Counter(want)
