"""The sliding burst rule: at least N clicks within any closed span of W ms.

For a host with click times H and last-seen time ``L = max(H)``, the retained
clicks are ``K = {t in H : t >= L - R}``.  A retained click ``a`` starts a burst
when at least N retained clicks lie in ``[a, a + W]``.  The latest start wins:
``detection_time`` is the last click of that span and the host is flagged when
``detection_time > L - R``.

How the work is laid out for scale:

* Raw clicks are first folded into a **click histogram**: one row per
  (host, millisecond[, batch]) with a count.  Partial aggregation runs map-side,
  so even a host that sends a third of all traffic shrinks to at most one row
  per millisecond before any shuffle.
* Span counts are window functions over partitions keyed by
  (host, W-aligned bucket of the start).  A span ``[a, a+W]`` never leaves the
  bucket of ``a`` and the next one, so each histogram row is copied into its own
  bucket and the previous one.  A partition therefore holds at most ``2 W``
  milliseconds of one host's histogram, however hot the host is.
* Per-host results come from ``groupBy`` (partial + final aggregation), never
  from a window over all of a host's rows.

Arrival batches.  The streaming detectors decide once per (host, micro-batch)
over the clicks received so far, and clicks arrive out of event-time order.
:func:`batch_verdicts` reproduces those decisions in one batch job: a start
``a`` counts from the first batch by which ``a`` itself and at least N clicks of
its span have arrived.  The latest such start after batch ``b`` is then a running
maximum over the host's batches, and it is a burst inside the retention period
exactly when it is ``>= L_b - R``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstguard.rule import DEFAULT_RULE, Rule

# A batch id earlier than any real one, for state that predates the first batch.
SEED_BATCH = -(2**63)


def on_host(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Join condition on the host (null ip is a host of its own) and equal keys."""
    cond = left["ip"].eqNullSafe(right["ip"])
    for key in keys:
        cond = cond & (left[key] == right[key])
    return cond


def bucket_start(col: str | Column, width: int) -> Column:
    """Start of the ``width``-aligned bucket holding a time (floor, also for negatives)."""
    c = F.col(col) if isinstance(col, str) else col
    return c - F.pmod(c, F.lit(width))


def timed_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks that can be placed in time; a click without event_time never counts."""
    return clicks.where(F.col("event_time").isNotNull())


def click_histogram(clicks: DataFrame, *by: str) -> DataFrame:
    """``(ip, event_time, *by, n)``: click counts per host and millisecond."""
    return timed_clicks(clicks).groupBy("ip", "event_time", *by).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Span counts over the whole history


def span_counts(histogram: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """For every distinct (host, time a): clicks in ``[a, a + W]`` and the last of them.

    ``histogram`` has ``ip, event_time, n``.  Returns
    ``ip, event_time, n, span_count, span_last``.
    """
    w = rule.window_ms
    rows = histogram.withColumn("bucket", bucket_start("event_time", w)).withColumn(
        "g", F.explode(F.array(F.col("bucket"), F.col("bucket") - w))
    )
    span = Window.partitionBy("ip", "g").orderBy("event_time").rangeBetween(0, w)
    return (
        rows.select(
            "ip",
            "event_time",
            "n",
            "bucket",
            "g",
            F.sum("n").over(span).alias("span_count"),
            F.max("event_time").over(span).alias("span_last"),
        )
        .where(F.col("g") == F.col("bucket"))
        .drop("g", "bucket")
    )


def burst_membership(histogram: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """``ip, event_time, n, in_burst``: whether a host's time lies in any of its bursts.

    A time is inside a burst when one starts at most W ms before it.  Each row is copied
    into its own W-wide bucket and the next one, where that start would be looked for.
    """
    w = rule.window_ms
    rows = span_counts(histogram, rule).withColumn("bucket", bucket_start("event_time", w)).withColumn(
        "g", F.explode(F.array(F.col("bucket"), F.col("bucket") + w))
    )
    reach = Window.partitionBy("ip", "g").orderBy("event_time").rangeBetween(-w, 0)
    in_burst = F.max(F.col("span_count") >= rule.min_clicks).over(reach)
    return (
        rows.select("ip", "event_time", "n", "bucket", "g", in_burst.alias("in_burst"))
        .where(F.col("g") == F.col("bucket"))
        .drop("g", "bucket")
    )


def latest_burst(spans: DataFrame, min_clicks: int) -> Column:
    """Aggregate: ``struct(start, last)`` of the latest start with ``>= min_clicks`` in its span."""
    return F.max(
        F.when(
            F.col("span_count") >= min_clicks,
            F.struct(F.col("event_time").alias("start"), F.col("span_last").alias("last")),
        )
    )


def verdict_columns(last_seen: Column, burst: Column, rule: Rule) -> tuple[Column, Column]:
    """``(is_bot, detection_time)`` from the last-seen time and the latest burst."""
    floor = last_seen - rule.retention_ms
    is_bot = F.coalesce((burst["start"] >= floor) & (burst["last"] > floor), F.lit(False))
    return is_bot, F.when(is_bot, burst["last"])


def detect_whole_history(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """One verdict per host over all of its clicks, as if they came in one batch.

    Returns ``ip, last_seen, is_bot, detection_time``.
    """
    spans = span_counts(click_histogram(clicks), rule)
    per_host = spans.groupBy("ip").agg(
        F.max("event_time").alias("last_seen"), latest_burst(spans, rule.min_clicks).alias("burst")
    )
    is_bot, detection_time = verdict_columns(F.col("last_seen"), F.col("burst"), rule)
    return per_host.select("ip", "last_seen", is_bot.alias("is_bot"), detection_time.alias("detection_time"))


def retained_histogram(histogram: DataFrame, last_seen: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Histogram rows within retention of their host's last-seen time.

    ``last_seen`` has one row per host (``ip, last_seen``).  Retained clicks lie in the bucket
    of the last-seen time or the one before it, with buckets as wide as the retention period.
    The join is on host and bucket, so a host's older clicks are dropped where they are, and
    no task gathers its history.
    """
    width = max(rule.retention_ms, 1)
    last = bucket_start("last_seen", width)
    ends = last_seen.withColumn("chunk", F.explode(F.array(last, last - width)))
    dealt = histogram.withColumn("chunk", bucket_start("event_time", width))
    joined = dealt.join(ends, on_host(dealt, ends, "chunk")).select(*(dealt[c] for c in histogram.columns), ends["last_seen"])
    return joined.where(F.col("event_time") >= F.col("last_seen") - rule.retention_ms)


def expand_times(times_with_counts: Column) -> Column:
    """``array<struct<t, n>>`` sorted by t, as the flat sorted array of times with repeats."""
    return F.flatten(
        F.transform(F.array_sort(times_with_counts), lambda x: F.array_repeat(x["t"], x["n"].cast("int")))
    )


# ---------------------------------------------------------------------------
# Verdicts per arrival batch

BURST_STEP_SCHEMA = "ip string, batch_id bigint, start bigint, last bigint"


def _burst_steps_of_group(pdf: pd.DataFrame, min_clicks: int, width: int, chunk: int) -> pd.DataFrame:
    """The latest burst known after each batch in one (host, chunk) group.

    The group holds the histogram rows of the chunk ``[g, g + chunk)`` and of
    the first ``W`` ms after it.  A start in the chunk counts from the first batch
    by which it and at least ``min_clicks`` clicks of its span have arrived.  Gives
    one row per batch with such a start: the latest one and its span's last click.
    """
    t = pdf["event_time"].to_numpy(np.int64)
    b = pdf["batch_id"].to_numpy(np.int64)
    n = pdf["n"].to_numpy(np.int64)
    order = np.lexsort((b, t))
    t, b, n = t[order], b[order], n[order]
    g = int(pdf["g"].iloc[0])
    starts = np.unique(t[(t >= g) & (t < g + chunk)])
    lo = np.searchsorted(t, starts, "left")
    hi = np.searchsorted(t, starts + width, "right")
    steps = []
    for batch in np.unique(b):
        arrived = b <= batch
        total = np.concatenate(([0], np.cumsum(n * arrived)))
        # rows are sorted by (time, batch), so b[lo] is the batch that brought the start
        active = np.flatnonzero((b[lo] <= batch) & (total[hi] - total[lo] >= min_clicks))
        if len(active):
            span = slice(lo[active[-1]], hi[active[-1]])
            steps.append((pdf["ip"].iloc[0], batch, starts[active[-1]], t[span][arrived[span]][-1]))
    return pd.DataFrame(steps, columns=["ip", "batch_id", "start", "last"])


def chunked(histogram: DataFrame, rule: Rule, chunk: int) -> DataFrame:
    """Histogram rows keyed by (host, chunk ``g``) so every span of a start in the chunk is present.

    A row belongs to its own chunk, and also to the previous one when it lies in
    the first W ms of its chunk (a span reaches at most W past its start).
    Chunks with fewer than N clicks cannot hold a burst and are dropped.
    """
    w = rule.window_ms
    own = bucket_start("event_time", chunk)
    rows = histogram.withColumn("own", own).withColumn(
        "g",
        F.explode(
            F.when(F.col("event_time") - F.col("own") <= w, F.array(F.col("own"), F.col("own") - chunk)).otherwise(
                F.array(F.col("own"))
            )
        ),
    )
    total = F.sum("n").over(Window.partitionBy("ip", "g"))
    return rows.withColumn("group_clicks", total).where(F.col("group_clicks") >= rule.min_clicks).drop(
        "own", "group_clicks"
    )


# Width of the time chunks the pandas steps work on, in spans: wide enough that
# a group carries real work, narrow enough that a hot host's group stays small.
CHUNK_SPANS = 6


def burst_steps(histogram: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """``ip, batch_id, start, last``: the latest burst of each time chunk as it grows with the batches.

    ``histogram`` has ``ip, event_time, batch_id, n``.  Work is grouped by
    (host, time chunk of the start); a group holds at most a chunk plus one
    span of one host's histogram, however hot the host.
    """
    n_min, width, chunk = rule.min_clicks, rule.window_ms, CHUNK_SPANS * rule.window_ms

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _burst_steps_of_group(pdf, n_min, width, chunk)

    return (
        chunked(histogram, rule, chunk)
        .select("ip", "g", "event_time", "batch_id", "n")
        .groupBy("ip", "g")
        .applyInPandas(run, BURST_STEP_SCHEMA)
    )


def batch_verdicts(histogram: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """The sliding verdict of every host after every batch in which it has clicks.

    ``histogram`` has ``ip, event_time, batch_id, n``.  Returns
    ``ip, batch_id, last_seen, is_bot, detection_time``.  A later start wins and the
    last click of a start only grows, so a running maximum of (start, last click)
    over the host's batches is its latest burst after each of them.

    The histogram is reduced to one row per host and batch by hashing.  Only the few bursts and
    these rows are sorted, which keeps the memory of a task small.
    """
    seen = histogram.groupBy("ip", "batch_id").agg(F.max("event_time").alias("latest")).withColumn(
        "step", F.lit(None).cast("struct<start: bigint, last: bigint>")
    )
    bursts = burst_steps(histogram, rule).select(
        "ip", "batch_id", F.lit(None).cast("bigint").alias("latest"), F.struct("start", "last").alias("step")
    )
    # The range takes in all rows of the current batch, its bursts as well as its row of seen clicks.
    so_far = Window.partitionBy("ip").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = seen.unionByName(bursts).select(
        "ip", "batch_id", "latest", F.max("latest").over(so_far).alias("last_seen"), F.max("step").over(so_far).alias("burst")
    ).where(F.col("latest").isNotNull())
    is_bot, detection_time = verdict_columns(F.col("last_seen"), F.col("burst"), rule)
    return running.select(
        "ip", "batch_id", "last_seen", is_bot.alias("is_bot"), detection_time.alias("detection_time")
    )


def label_by_batch(clicks: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stamp each timed click with its host's verdict after the click's batch."""
    timed = timed_clicks(clicks)
    joined = timed.join(verdicts, on_host(timed, verdicts, "batch_id"), "left")
    return joined.select(
        timed["*"],
        F.coalesce(verdicts["is_bot"], F.lit(False)).alias("is_bot"),
        verdicts["detection_time"],
    )


def sliding_labels(clicks: DataFrame, rule: Rule = DEFAULT_RULE, seed: DataFrame | None = None) -> DataFrame:
    """Every timed click with ``is_bot`` and ``detection_time`` of its host after its batch.

    ``seed`` optionally holds ``ip, event_time`` clicks known before the first
    batch (stored host state); they count but produce no output rows.
    """
    histogram = click_histogram(clicks, "batch_id")
    if seed is not None:
        seeded = seed.where(F.col("event_time").isNotNull()).groupBy("ip", "event_time").agg(
            F.count(F.lit(1)).alias("n")
        ).select("ip", "event_time", F.lit(SEED_BATCH).cast("bigint").alias("batch_id"), "n")
        histogram = histogram.unionByName(seeded)
    return label_by_batch(clicks, batch_verdicts(histogram, rule))
