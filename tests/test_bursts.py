"""Burst reports and state jobs against row-by-row models of the rule, and edge cases of streams."""

from __future__ import annotations

import ipaddress
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from burstguard.plans import bursts, reconcile
from burstguard.sources.tables import CLICK_MESSAGES_SCHEMA, HOST_STATES_SCHEMA, read_click_log
from burstguard.streaming import quarantine, sliding, snapshots, sources
from reference_model import sliding_batch_labels, sliding_verdict

HOUR = 3_600_000


def clicks_of(spark, folder):
    return [r for r in read_click_log(spark, folder).collect() if r.event_time is not None]


def burst_times(rows, host):
    """{(host, time)} of all times inside a span of 10 s that starts at a click and holds 20 clicks."""
    times = defaultdict(list)
    for r in rows:
        times[host(r)].append(r.event_time)
    found = set()
    for h, ts in times.items():
        ts.sort()
        for a in ts:
            lo, hi = bisect_left(ts, a), bisect_right(ts, a + 10_000)
            if hi - lo >= 20:
                found.update((h, t) for t in ts[lo:hi])
    return found


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_url_burst_concentration(spark, folder):
    rows = clicks_of(spark, folder)
    inside = burst_times(rows, lambda r: r.ip)
    total, burst = Counter(r.url for r in rows), Counter(r.url for r in rows if (r.ip, r.event_time) in inside)
    got = {r.url: (r.clicks, r.burst_clicks, r.burst_share) for r in bursts.url_burst_concentration(spark, folder).collect()}
    assert got == {u: (n, burst[u], burst[u] / n) for u, n in total.items()}


def test_billing_corrections(spark, folder):
    rows = clicks_of(spark, folder)
    inside = burst_times(rows, lambda r: r.ip)
    verdicts = sliding_batch_labels([(r.id, r.ip, r.event_time, r.batch_id) for r in rows])
    billed, credited = Counter(), Counter()
    for r in rows:
        if not verdicts[r.ip, r.batch_id][0]:
            key = (r.url, r.event_time - r.event_time % HOUR)
            billed[key] += 1
            credited[key] += (r.ip, r.event_time) in inside
    got = {(r[0], r[1]): (r[2], r[3]) for r in bursts.billing_corrections(spark, folder).collect()}
    assert got == {k: (billed[k], n) for k, n in credited.items() if n}


def test_host_ban_timeline(spark, folder):
    times = defaultdict(Counter)
    for r in clicks_of(spark, folder):
        times[r.ip][r.event_time] += 1
    want = set()
    for ip, counts in times.items():
        ban = None
        for t in sorted(counts):
            banned = sliding_verdict([u for u, n in counts.items() if t - 600_000 <= u <= t for _ in range(n)])[0]
            if ban and not banned:
                want.add((ip, ban[0], t, ban[1]))
                ban = None
            elif banned:
                ban = (ban[0], ban[1] + counts[t]) if ban else (t, counts[t])
        if ban:
            want.add((ip, ban[0], None, ban[1]))
    got = [tuple(r) for r in bursts.host_ban_timeline(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_network_burst_report(spark, folder):
    rows = []
    for r in clicks_of(spark, folder):
        try:
            rows.append((r, ipaddress.ip_address((r.ip or "").strip())))
        except ValueError:
            continue

    def network(a):
        return f"{ipaddress.ip_network(f'{a}/24', strict=False)}" if a.version == 4 else a.exploded.replace(":", "")[:16]

    names = {id(r): (network(a), a) for r, a in rows}
    plain = [r for r, _ in rows]
    of_network, of_host = burst_times(plain, lambda r: names[id(r)][0]), burst_times(plain, lambda r: names[id(r)][1])
    want = defaultdict(lambda: [set(), 0, 0, 0])
    for r in plain:
        net, host = names[id(r)]
        entry = want[net]
        entry[0].add(host)
        entry[1] += 1
        entry[2] += (net, r.event_time) in of_network
        entry[3] += (host, r.event_time) in of_host
    got = {r.network: tuple(r)[1:] for r in bursts.network_burst_report(spark, folder).collect()}
    assert got == {k: (len(h), n, b, own, b - own) for k, (h, n, b, own) in want.items()}


def test_addresses_have_one_spelling():
    assert bursts.address_and_network(" 10.0.0.7\t") == ("10.0.0.7", "10.0.0.0/24")
    assert bursts.address_and_network("2001:DB8:0::1") == bursts.address_and_network("2001:db8::1")
    assert bursts.address_and_network("2001:db8::1")[1] == "20010db800000000"
    for text in (None, "", "10.0.0.07", "10.0.0", "fe80::1%eth0", "host"):
        assert bursts.address_and_network(text) == (None, None)


def run_steps(spark, tmp_path, schema, steps, *starts):
    """Add each list of rows to a folder and run the streams over it to the end."""
    for k, rows in enumerate(steps):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/step-{k}")
        for start in starts:
            start().awaitTermination()


def test_clicks_without_ip_are_one_host_across_micro_batches(spark, tmp_path):
    schema = "id string, type string, ip string, event_time bigint, url string, batch_id bigint"
    steps = [[(f"{k}-{i}", "click", None, 1000 * k + i, "u", k) for i in range(10)] for k in range(2)]
    initial = spark.createDataFrame([], HOST_STATES_SCHEMA)

    def start():
        clicks = sources.click_file_stream(spark, f"{tmp_path}/in/*")
        return snapshots.start_state_table_stream(clicks, initial, f"{tmp_path}/out", f"{tmp_path}/table", f"{tmp_path}/ckpt")

    run_steps(spark, tmp_path, schema, steps, start)
    flags = {(r.batch_id, r.is_bot) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert flags == {(0, False), (1, True)}
    assert snapshots.latest_table(spark, f"{tmp_path}/table").count() == 0


def test_every_message_is_labelled_or_rejected_once(spark, tmp_path):
    import datetime as dt

    def message(partition, offset, minutes, value):
        return ("clicks", partition, offset, dt.datetime(2024, 1, 1, 12) + dt.timedelta(minutes=minutes), None, value)

    # made up for the test: a message delivered again later, a bad one, and a partition an hour behind
    good = '{"type":"click","ip":"1.1.1.1","event_time":5,"url":"u"}'
    steps = [
        [message(0, 0, 60, good), message(0, 1, 60, "{"), message(0, 1, 60, "{")],
        [message(0, 0, 60, good), message(1, 0, 0, None), message(1, 1, 0, good)],
    ]

    def messages():
        return sources.message_file_stream(spark, f"{tmp_path}/in/*")

    run_steps(
        spark, tmp_path, CLICK_MESSAGES_SCHEMA, steps,
        lambda: sliding.start_label_stream(sources.strict_click_stream(messages()), f"{tmp_path}/labels", f"{tmp_path}/ckpt-1"),
        lambda: quarantine.start_reject_stream(messages(), f"{tmp_path}/rejects", f"{tmp_path}/ckpt-2"),
    )
    labels, rejects = spark.read.parquet(f"{tmp_path}/labels"), spark.read.parquet(f"{tmp_path}/rejects")
    log = spark.read.parquet(*[f"{tmp_path}/in/step-{k}" for k in range(2)])
    assert sorted((r.kafka_partition, r.kafka_offset, r.reason) for r in rejects.collect()) == [
        (0, 1, "malformed JSON"), (1, 0, "null message"),
    ]
    assert reconcile.misplaced(reconcile.accounts(log, labels, rejects)).count() == 0
    assert reconcile.misplaced(reconcile.accounts(log, labels.union(labels), rejects.limit(0))).count() == 4
    per_hour = {(r.kafka_partition, r.messages, r.labelled, r.rejected) for r in reconcile.accounts_by_hour(log, labels, rejects).collect()}
    assert per_hour == {(0, 2, 1, 1), (1, 2, 1, 1)}
