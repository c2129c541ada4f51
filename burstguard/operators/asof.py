"""Event-time labelling: each click judged by its host's clicks up to its own time.

For a click of host h at time t, the history is every click of h at or before t
(any arrival batch), ``L = t`` and the retained clicks lie in ``[t - R, t]``.
A start u is *active at t* once the N-th click counted from u (in time order,
within ``[u, u + W]``) has happened; call that time ``tau(u)``.  The latest start
active at t is ``A = max{u : tau(u) <= t}``, and the click is flagged when
``A >= t - R`` and the last click of A's span up to t is later than ``t - R``.

Scale layout: ``tau`` is computed per (host, W-bucket) group over the click
histogram (bounded by 2 W milliseconds of one host), and the running maximum of
active starts runs in partitions keyed by (host, R-chunk of time).  Only starts
active within the last R can matter, so each activation is copied to its own
chunk and the next one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstguard.operators.sliding import CHUNK_SPANS, bucket_start, chunked, click_histogram, timed_clicks
from burstguard.rule import DEFAULT_RULE, Rule

ACTIVATION_TIME_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("tau", T.LongType()),
        T.StructField("span_last", T.LongType()),
    ]
)


def _activation_times(pdf: pd.DataFrame, min_clicks: int, width: int, chunk: int) -> pd.DataFrame:
    """``tau`` and span end for the starts of chunk ``g`` in one (host, chunk) group."""
    t = pdf["event_time"].to_numpy(np.int64)
    n = pdf["n"].to_numpy(np.int64)
    order = np.argsort(t, kind="stable")
    t, n = t[order], n[order]
    g = int(pdf["g"].iloc[0])
    ip = pdf["ip"].iloc[0]
    pos = np.nonzero((t >= g) & (t < g + chunk))[0]
    cum = np.cumsum(n)
    before = cum[pos] - n[pos]
    reach = np.searchsorted(cum, before + min_clicks, "left")
    ok = reach < len(t)
    reach_c = np.minimum(reach, len(t) - 1)
    ok &= t[reach_c] <= t[pos] + width
    last_idx = np.searchsorted(t, t[pos] + width, "right") - 1
    keep = pos[ok]
    return pd.DataFrame(
        {
            "ip": pd.Series([ip] * len(keep), dtype=object),
            "start": t[keep],
            "tau": t[reach_c[ok]],
            "span_last": t[last_idx[ok]],
        }
    )


def activation_times(histogram: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """``ip, start, tau, span_last`` for every start that ever becomes a burst."""
    n_min, w, chunk = rule.min_clicks, rule.window_ms, CHUNK_SPANS * rule.window_ms

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _activation_times(pdf, n_min, w, chunk)

    return (
        chunked(histogram, rule, chunk)
        .select("ip", "g", "event_time", "n")
        .groupBy("ip", "g")
        .applyInPandas(run, ACTIVATION_TIME_SCHEMA)
    )


def asof_verdicts(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """``ip, event_time, n, is_bot, detection_time`` for every distinct (host, click time)."""
    r = rule.retention_ms
    histogram = click_histogram(clicks)
    acts = activation_times(histogram, rule)
    chunk = F.floor(F.col("at") / F.lit(r)) if r > 0 else F.col("at")
    events = acts.select(
        "ip",
        F.col("tau").alias("at"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("n"),
        F.struct(F.col("start"), F.col("span_last")).alias("burst"),
    )
    if r > 0:
        events = events.withColumn("c0", F.floor(F.col("at") / F.lit(r))).withColumn(
            "chunk", F.explode(F.array(F.col("c0"), F.col("c0") + 1))
        ).drop("c0")
    else:
        events = events.withColumn("chunk", F.col("at"))
    queries = histogram.select(
        "ip",
        F.col("event_time").alias("at"),
        F.lit(1).alias("kind"),
        "n",
        F.lit(None).cast("struct<start:bigint,span_last:bigint>").alias("burst"),
    ).withColumn("chunk", chunk)
    upto = (
        Window.partitionBy("ip", "chunk")
        .orderBy("at", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scored = (
        events.unionByName(queries)
        .withColumn("best", F.max("burst").over(upto))
        .where(F.col("kind") == 1)
    )
    t = F.col("at")
    start = F.col("best.start")
    last = F.when(t <= start + rule.window_ms, t).otherwise(F.col("best.span_last"))
    is_bot = F.coalesce((start >= t - r) & (last > t - r), F.lit(False))
    return scored.select(
        "ip", t.alias("event_time"), "n", is_bot.alias("is_bot"), F.when(is_bot, last).alias("detection_time")
    )


def asof_labels(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Every timed click with ``is_bot`` and ``detection_time`` as of its own event time."""
    timed = timed_clicks(clicks)
    verdicts = asof_verdicts(clicks, rule).withColumnRenamed("ip", "v_ip").withColumnRenamed("event_time", "v_time")
    joined = timed.join(
        verdicts, F.col("ip").eqNullSafe(F.col("v_ip")) & (F.col("event_time") == F.col("v_time")), "left"
    )
    return joined.select(*timed.columns, "is_bot", "detection_time")


def bans_at(clicks: DataFrame, moments: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """The bans in force at given moments, which need not be clicks themselves.

    ``moments`` has ``ip`` and ``at``.  Returns ``ip, at, detection_time`` for each distinct
    moment at which the host's clicks up to then make it a bot.  A moment is looked up among
    the activations and clicks of the retention period before it, never in a host's whole
    history.
    """
    r = rule.retention_ms
    histogram = click_histogram(clicks)
    none, burst = F.lit(None), "struct<start:bigint,span_last:bigint>"
    active = activation_times(histogram, rule).select("ip", F.col("tau").alias("at"), F.struct("start", "span_last").alias("burst"), none.cast("bigint").alias("click"))
    clicked = histogram.select("ip", F.col("event_time").alias("at"), none.cast(burst).alias("burst"), F.col("event_time").alias("click"))
    own = bucket_start("at", r)
    known = active.unionByName(clicked).withColumn("asked", F.lit(False)).withColumn("chunk", F.explode(F.array(own, own + r)))
    asked = moments.select("ip", "at").distinct().select("ip", "at", none.cast(burst).alias("burst"), none.cast("bigint").alias("click"), F.lit(True).alias("asked"), own.alias("chunk"))
    upto = Window.partitionBy("ip", "chunk").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = known.unionByName(asked).select("ip", "at", "asked", F.max("burst").over(upto).alias("best"), F.max("click").over(upto).alias("last_click"))
    inside = F.col("at") <= F.col("best.start") + rule.window_ms
    detection = F.when(inside, F.col("last_click")).otherwise(F.col("best.span_last"))
    banned = F.col("asked") & (F.col("best.start") >= F.col("at") - r) & (detection > F.col("at") - r)
    return found.where(banned).select("ip", "at", detection.alias("detection_time"))
