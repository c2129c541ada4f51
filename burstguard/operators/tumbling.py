"""The tumbling burst rule with a global event-time watermark.

Clicks fall in epoch-aligned buckets ``[kW, (k+1)W)``.  A bucket holding at
least N clicks is flagged at its last click, and stays flagged while that click
is later than ``L - R`` on the host's own clock.  Before any of this, a click is
*late* and dropped when its time is at or behind the watermark of its
micro-batch: the largest click time of all hosts in earlier batches minus D.

Batch twins of the streaming detector are built from aggregates whose size is
bounded by the number of batches or by (host, bucket) pairs, never from a
window over all of one host's clicks:

* the watermark table has one row per batch;
* bucket counts are partial aggregates per (host, bucket, batch);
* running sums per bucket and running maxima per host run over those
  aggregates, one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstguard.operators.sliding import SEED_BATCH, bucket_start, on_host
from burstguard.rule import DEFAULT_RULE, Rule


def batch_watermarks(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """``batch_id, batch_max, watermark``: the watermark each batch is judged by.

    The watermark of batch b is the largest event time of all rows of batches
    before b, minus D; null for the first batch.  The table has one row per batch,
    so the unpartitioned running maximum over it stays small at any data volume.
    """
    per_batch = clicks.groupBy("batch_id").agg(F.max("event_time").alias("batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch_id",
        "batch_max",
        (F.max("batch_max").over(earlier) - rule.watermark_ms).alias("watermark"),
    )


def with_watermark(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Clicks with the watermark of their batch and a ``late`` flag.

    The watermark table has one row per batch; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    marks = batch_watermarks(clicks, rule).select(F.col("batch_id").alias("wm_batch"), "watermark")
    joined = clicks.join(marks, clicks["batch_id"] == marks["wm_batch"], "left").drop("wm_batch")
    return joined.withColumn(
        "late", F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    )


def on_time_clicks(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Timed clicks that are not behind their batch's watermark, with ``watermark``."""
    marked = with_watermark(clicks, rule)
    return marked.where(F.col("event_time").isNotNull() & ~F.col("late")).drop("late")


def bucket_counts(clicks: DataFrame, rule: Rule = DEFAULT_RULE, *by: str) -> DataFrame:
    """``ip, *by, window_start, n_clicks, last_click`` over timed clicks."""
    timed = clicks.where(F.col("event_time").isNotNull())
    return (
        timed.withColumn("window_start", bucket_start("event_time", rule.window_ms))
        .groupBy("ip", *by, "window_start")
        .agg(F.count(F.lit(1)).alias("n_clicks"), F.max("event_time").alias("last_click"))
    )


def bucket_flags(buckets: DataFrame, last_seen: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per (host, bucket): ``flagged`` (N or more clicks) and ``live`` (still within retention).

    ``last_seen`` has one row per host, ``ip, last_seen``.
    """
    joined = buckets.join(last_seen, on_host(buckets, last_seen), "inner").select(
        buckets["*"], last_seen["last_seen"]
    )
    flagged = F.col("n_clicks") >= rule.min_clicks
    return joined.withColumn("flagged", flagged).withColumn(
        "live", flagged & (F.col("last_click") > F.col("last_seen") - rule.retention_ms)
    )


def batch_verdicts(
    kept: DataFrame,
    rule: Rule = DEFAULT_RULE,
    seed_buckets: DataFrame | None = None,
    seed_hosts: DataFrame | None = None,
) -> DataFrame:
    """The tumbling verdict of every host after every batch where it has kept clicks.

    ``kept`` are the on-time clicks (see :func:`on_time_clicks`).  Optional
    seeds carry state from before the first batch: ``seed_buckets`` with
    ``ip, window_start, n_clicks, last_click`` and ``seed_hosts`` with
    ``ip, last_seen``.  Returns ``ip, batch_id, last_seen, is_bot`` for the
    batches of ``kept``.
    """
    per_bucket_batch = bucket_counts(kept, rule, "batch_id")
    per_batch = kept.groupBy("ip", "batch_id").agg(F.max("event_time").alias("batch_max"))
    if seed_buckets is not None:
        per_bucket_batch = per_bucket_batch.unionByName(
            seed_buckets.select(
                "ip", F.lit(SEED_BATCH).cast("bigint").alias("batch_id"), "window_start", "n_clicks", "last_click"
            )
        )
    if seed_hosts is not None:
        per_batch = per_batch.unionByName(
            seed_hosts.select("ip", F.lit(SEED_BATCH).cast("bigint").alias("batch_id"), F.col("last_seen").alias("batch_max"))
        )
    in_bucket = (
        Window.partitionBy("ip", "window_start")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_bucket_batch.select(
        "ip",
        "batch_id",
        F.sum("n_clicks").over(in_bucket).alias("count_so_far"),
        F.max("last_click").over(in_bucket).alias("last_so_far"),
    )
    full = (
        running.where(F.col("count_so_far") >= rule.min_clicks)
        .groupBy("ip", "batch_id")
        .agg(F.max("last_so_far").alias("full_last"))
        .withColumnRenamed("ip", "f_ip")
        .withColumnRenamed("batch_id", "f_batch")
    )
    joined = per_batch.join(
        full, F.col("ip").eqNullSafe(F.col("f_ip")) & (F.col("batch_id") == F.col("f_batch")), "left"
    )
    so_far = Window.partitionBy("ip").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = joined.select(
        "ip",
        "batch_id",
        F.max("batch_max").over(so_far).alias("last_seen"),
        F.max("full_last").over(so_far).alias("burst_last"),
    ).where(F.col("batch_id") != SEED_BATCH)
    is_bot = F.coalesce(F.col("burst_last") > F.col("last_seen") - rule.retention_ms, F.lit(False))
    return per.select("ip", "batch_id", "last_seen", is_bot.alias("is_bot"))


def tumbling_labels(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Every on-time click with its host's tumbling verdict after the click's batch.

    Late clicks and clicks without a time give no row.  Adds ``watermark`` and ``is_bot``.
    """
    kept = on_time_clicks(clicks, rule)
    verdicts = batch_verdicts(kept, rule).withColumnRenamed("ip", "v_ip").withColumnRenamed("batch_id", "v_batch")
    joined = kept.join(
        verdicts, F.col("ip").eqNullSafe(F.col("v_ip")) & (F.col("batch_id") == F.col("v_batch")), "left"
    )
    return joined.select(*kept.columns, F.coalesce(F.col("is_bot"), F.lit(False)).alias("is_bot"))
