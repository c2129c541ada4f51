"""Verdicts and new state of hosts after a micro-batch, for detectors that keep state per host.

Spark sums the clicks by host, arrival batch and millisecond.  A host's sums then meet its state
in one pass over the sorted rows, which gives its verdict after each arrival batch and the state
that it leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstguard.operators.sliding import SEED_BATCH, click_histogram, on_host
from burstguard.rule import DEFAULT_RULE, Rule

HOSTS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("times", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("is_bot", T.BooleanType()),
    ]
)
STEP_SCHEMA = "ip string, batch_id long, is_bot boolean, detection_time long, changed boolean, retained long, times array<long>, counts array<long>"
STEP_NAMES = [field.split()[0] for field in STEP_SCHEMA.split(", ")]
NONE = np.empty(0, np.int64)
BROADCAST_ROWS = 250_000


def sliding_step(times: np.ndarray, counts: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray, bool, int | None]:
    """Retention and detection over one host's click histogram (times ascending, distinct).

    Returns the retained histogram and the verdict ``(is_bot, detection_time)``.
    """
    floor = int(times[-1]) - rule.retention_ms
    if times[0] < floor:
        keep = np.searchsorted(times, floor)
        times, counts = times[keep:], counts[keep:]
    if counts.sum() < rule.min_clicks:
        return times, counts, False, None
    cum = np.concatenate(([0], np.cumsum(counts)))
    hi = np.searchsorted(times, times + rule.window_ms, "right")
    starts = np.flatnonzero(cum[hi] - cum[:-1] >= rule.min_clicks)
    if len(starts):
        detection = int(times[hi[starts[-1]] - 1])
        if detection > floor:
            return times, counts, True, detection
    return times, counts, False, None


def _merge(times: np.ndarray, counts: np.ndarray, new_times: np.ndarray, new_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    times, counts = np.concatenate((times, new_times)), np.concatenate((counts, new_counts))
    if (times[1:] > times[:-1]).all():
        return times, counts
    uniq, inverse = np.unique(times, return_inverse=True)
    return uniq, np.bincount(inverse, weights=counts).astype(np.int64)


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of an Arrow column as slices of its values."""
    values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy()).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of each row's host, and the row, time and count of each entry of the lists."""
    codes = batch.column("ip").dictionary_encode("encode").indices.to_numpy()
    host = np.concatenate(([0], np.cumsum(codes[1:] != codes[:-1])))
    row = np.repeat(np.arange(len(host)), batch.column("times").value_lengths().to_numpy())
    return host, row, batch.column("times").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()


def quiet_rows(batch: pa.RecordBatch, rule: Rule) -> np.ndarray:
    """Marks the rows of hosts with too few clicks for a burst whose rows all lie in ``batch``."""
    host, row, _, counts = _rows(batch)
    quiet = np.bincount(host[row], weights=counts, minlength=host[-1] + 1) < rule.min_clicks
    last = np.flatnonzero(np.append(np.diff(host), 1))
    quiet &= batch.column("batch_id").to_numpy()[last] != SEED_BATCH
    quiet[[0, -1]] = False  # these may go on in the batches around this one
    return quiet[host]


def quiet_steps(batch: pa.RecordBatch, rule: Rule) -> Iterator[pa.RecordBatch]:
    """What :func:`walk_hosts` gives for the hosts of :func:`quiet_rows`, all of them at once.

    None of them is ever flagged.  They have fewer rows than a burst has clicks, so each loop
    takes a few turns over whole columns.
    """
    host, row, times, counts = _rows(batch)
    n, lowest = len(host), np.iinfo(np.int64).min
    end = np.flatnonzero(np.append(np.diff(host), 1))
    place = np.arange(n) - np.concatenate(([0], end[:-1] + 1))[host]
    seen = np.full(n, lowest)  # the host's last click so far
    np.maximum.at(seen, row, times)
    for k in range(1, place.max() + 1):
        later = np.flatnonzero(place == k)
        seen[later] = np.maximum(seen[later], seen[later - 1])
    floor = np.where(seen < lowest + rule.retention_ms, lowest, seen - rule.retention_ms)
    retained = np.zeros(n, np.int64)
    for k in range(place.max() + 1):
        held = np.flatnonzero(row + k <= end[host[row]])
        held = held[times[held] >= floor[row[held] + k]]
        retained += np.bincount(row[held] + k, weights=counts[held], minlength=n).astype(np.int64)
    flags, ips, ids = batch.column("is_bot").to_numpy(zero_copy_only=False), batch.column("ip"), batch.column("batch_id").to_numpy()
    fresh = np.flatnonzero(ids != SEED_BATCH)
    changed = np.concatenate(([False], flags[:-1])) & (place > 0)
    lists = pa.list_(pa.int64())

    def table(at: np.ndarray, *columns: pa.Array) -> pa.RecordBatch:
        no_bot = pa.array(np.zeros(len(at), bool))
        return pa.RecordBatch.from_arrays([ips.take(pa.array(at)), columns[0], no_bot, pa.nulls(len(at), pa.int64()), *columns[1:]], STEP_NAMES)

    none = pa.nulls(len(fresh), lists)
    yield table(fresh, pa.array(ids[fresh]), pa.array(changed[fresh]), pa.array(retained[fresh]), none, none)
    kept = np.flatnonzero(times >= floor[end[host[row]]])
    kept = kept[np.lexsort((times[kept], host[row[kept]]))]
    of, at = host[row[kept]], times[kept]
    first = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (at[1:] != at[:-1]))))
    places = pa.array(np.concatenate(([0], np.cumsum(np.bincount(of[first], minlength=len(end))))).astype(np.int32))
    state = [pa.ListArray.from_arrays(places, pa.array(values)) for values in (at[first], np.add.reduceat(counts[kept], first))]
    yield table(end, pa.nulls(len(end), pa.int64()), pa.nulls(len(end), pa.bool_()), pa.nulls(len(end), pa.int64()), *state)


def walk_hosts(batches: Iterator[pa.RecordBatch], rule: Rule = DEFAULT_RULE) -> Iterator[pa.RecordBatch]:
    """The verdict of each host after each of its arrival batches, and then its new state.

    The rows come by host and batch id.  They hold the click histogram (times, counts) of a
    batch or, with the batch id SEED_BATCH, what the host's state held before.  Hosts with too
    few clicks for a burst are dealt with together, the others one by one.
    """
    types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], STEP_NAMES)
    ip, times, counts, was_bot, detection, begun = None, NONE, NONE, False, None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        quiet = quiet_rows(batch, rule)
        if quiet.any():
            yield from quiet_steps(batch.filter(pa.array(quiet)), rule)
            batch = batch.filter(pa.array(~quiet))
        steps = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("ip", "batch_id", "is_bot")), _lists(batch.column("times")), _lists(batch.column("counts")))
        for host, batch_id, flag, *new in rows:
            if host != ip or not begun:
                if begun:
                    steps.append((ip, None, was_bot, detection, None, None, times, counts))
                ip, times, counts, was_bot, detection, begun = host, NONE, NONE, False, None, True
            times, counts = _merge(times, counts, *new)
            if batch_id == SEED_BATCH:
                was_bot = flag
                continue
            times, counts, flag, detection = sliding_step(times, counts, rule)
            steps.append((ip, batch_id, flag, detection, flag != was_bot, int(counts.sum()), None, None))
            was_bot = flag
        if steps:
            yield table(steps)
    if begun:
        yield table([(ip, None, was_bot, detection, None, None, times, counts)])


def host_steps(clicks: DataFrame, hosts: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Verdicts (STEP_SCHEMA) per host and arrival batch of timed clicks, given the hosts' state.

    A row without batch_id holds a host's last verdict and its new state in times and counts.  Spark counts the
    clicks per host, batch and millisecond first, so what reaches Python depends on the time a
    host is active, not on how much it clicks.
    """
    sums = click_histogram(clicks, "batch_id").groupBy("ip", "batch_id").agg(F.collect_list(F.struct("event_time", "n")).alias("clicks"))
    fresh = sums.select("ip", "batch_id", F.col("clicks.event_time").alias("times"), F.col("clicks.n").alias("counts"), F.lit(False).alias("is_bot"))
    seen = clicks.select(F.col("ip").alias("host")).distinct()
    known = hosts.join(seen, F.col("ip").eqNullSafe(F.col("host")), "left_semi").withColumn("batch_id", F.lit(SEED_BATCH))
    in_order = fresh.unionByName(known).repartition("ip").sortWithinPartitions("ip", "batch_id")
    return in_order.mapInArrow(lambda batches: walk_hosts(batches, rule), STEP_SCHEMA)


def small_side(rows: DataFrame) -> DataFrame:
    """``rows`` marked for a broadcast join if there are few of them, so that the other side stays where it is."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def with_verdicts(clicks: DataFrame, steps: DataFrame) -> DataFrame:
    """Timed clicks with their host's verdict after the click's arrival batch, from :func:`host_steps`."""
    verdicts = steps.where(F.col("batch_id").isNotNull()).select("ip", "batch_id", "is_bot", "detection_time", "changed", "retained")
    labels = clicks.join(verdicts, on_host(clicks, verdicts, "batch_id"))
    return labels.select(clicks["*"], *(verdicts[c] for c in verdicts.columns[2:]))
