"""Detection jobs over the decoded click log.

Each job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.  The click log's ``batch_id`` is
the 10-second arrival micro-batch, so the per-batch jobs reproduce exactly what
the streaming detectors decide batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstguard.operators import asof, sliding, tumbling
from burstguard.operators.sliding import (
    bucket_start,
    click_histogram,
    expand_times,
    latest_burst,
    span_counts,
    timed_clicks,
    verdict_columns,
)
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.sources.tables import read_click_log

SENSITIVITY_THRESHOLDS = (5, 10, 15, 20, 25, 30, 40)


def _times_text(times_with_counts: F.Column) -> F.Column:
    return F.array_join(F.transform(expand_times(times_with_counts), lambda x: x.cast("string")), ",")


def host_batch_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's clicks per arrival micro-batch, as the detectors receive them."""
    clicks = timed_clicks(read_click_log(spark, folder))
    per_time = clicks.groupBy("ip", "batch_id", "event_time").agg(F.count(F.lit(1)).alias("n"))
    times = per_time.groupBy("ip", "batch_id").agg(
        F.sum("n").alias("n_clicks"),
        _times_text(F.collect_list(F.struct(F.col("event_time").alias("t"), F.col("n")))).alias("click_times"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    ids = clicks.groupBy("ip", "batch_id").agg(F.count_distinct("id").alias("n_ids")).withColumnRenamed(
        "ip", "i_ip"
    ).withColumnRenamed("batch_id", "i_batch")
    return times.join(
        ids, F.col("ip").eqNullSafe(F.col("i_ip")) & (F.col("batch_id") == F.col("i_batch")), "inner"
    ).select("ip", "batch_id", F.col("n_clicks").cast("bigint"), "click_times", "first_time", "last_time", "n_ids")


def flatten_host_batches(batches: DataFrame) -> DataFrame:
    """One row per click from per-host batch lists; empty lists give nothing.

    ``batches`` has a ``clicks`` column of ``array<struct<id, type, ip,
    event_time, url, batch_id>>``.
    """
    return batches.select(F.inline("clicks"))


def host_bucket_counts(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per host, arrival batch and 10-second event-time bucket: click count and last click."""
    return tumbling.bucket_counts(read_click_log(spark, folder), rule, "batch_id").select(
        "ip", "batch_id", "window_start", "n_clicks", "last_click"
    )


def host_last_seen_frame(clicks: DataFrame) -> DataFrame:
    """``ip, batch_id, last_seen, batch_max``: last-seen time as of the end of each batch."""
    per_batch = timed_clicks(clicks).groupBy("ip", "batch_id").agg(F.max("event_time").alias("batch_max"))
    so_far = Window.partitionBy("ip").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select("ip", "batch_id", F.max("batch_max").over(so_far).alias("last_seen"), "batch_max")


def host_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's last-seen click time after every batch in which it appears."""
    return host_last_seen_frame(read_click_log(spark, folder))


def last_seen_per_host(clicks: DataFrame) -> DataFrame:
    return timed_clicks(clicks).groupBy("ip").agg(F.max("event_time").alias("last_seen"))


def retain_recent_clicks(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Clicks within the retention period before their host's last-seen time."""
    clicks = timed_clicks(read_click_log(spark, folder))
    last = last_seen_per_host(clicks).withColumnRenamed("ip", "l_ip")
    joined = clicks.join(last, F.col("ip").eqNullSafe(F.col("l_ip")), "inner")
    return joined.where(F.col("event_time") >= F.col("last_seen") - rule.retention_ms).select(
        "id", "ip", "event_time", "batch_id"
    )


def clicks_in_span(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """For each click, the same host's clicks in the closed span starting at it, and their last."""
    clicks = timed_clicks(read_click_log(spark, folder))
    spans = span_counts(click_histogram(clicks), rule).select(
        F.col("ip").alias("s_ip"), F.col("event_time").alias("s_time"), "span_count", "span_last"
    )
    joined = clicks.join(
        spans, F.col("ip").eqNullSafe(F.col("s_ip")) & (F.col("event_time") == F.col("s_time")), "inner"
    )
    return joined.select("id", "ip", "event_time", "span_count", "span_last")


def detect_bots_sliding(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per host over its whole history: retention, then its latest burst."""
    return sliding.detect_whole_history(read_click_log(spark, folder), rule)


def detect_bots_tumbling(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Each host's 10-second buckets, flagged at their last click when they hold N clicks."""
    buckets = tumbling.bucket_counts(read_click_log(spark, folder), rule)
    flagged = F.col("n_clicks") >= rule.min_clicks
    return buckets.select(
        "ip",
        "window_start",
        "n_clicks",
        "last_click",
        flagged.alias("flagged"),
        F.when(flagged, F.col("last_click")).alias("detection_time"),
    )


def host_verdict(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """A host's tumbling buckets reduced to one flag over its whole history."""
    clicks = read_click_log(spark, folder)
    flags = tumbling.bucket_flags(tumbling.bucket_counts(clicks, rule), last_seen_per_host(clicks), rule)
    return flags.groupBy("ip").agg(
        F.bool_or("live").alias("is_bot"),
        F.count_if("live").alias("live_buckets"),
        F.count_if("flagged").alias("flagged_buckets"),
    )


def assign_tumbling_window(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Every timed click tagged with its 10-second event-time bucket."""
    clicks = timed_clicks(read_click_log(spark, folder))
    start = bucket_start("event_time", rule.window_ms)
    return clicks.select(
        "id", "ip", "event_time", start.alias("window_start"), (start + rule.window_ms).alias("window_end")
    )


def host_state_snapshot(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per host: retained clicks of its whole history and the sliding verdict over them."""
    clicks = read_click_log(spark, folder)
    histogram = click_histogram(clicks)
    spans = span_counts(histogram, rule)
    per_host = spans.groupBy("ip").agg(
        F.max("event_time").alias("last_seen"), latest_burst(spans, rule.min_clicks).alias("burst")
    )
    is_bot, detection_time = verdict_columns(F.col("last_seen"), F.col("burst"), rule)
    verdicts = per_host.select("ip", "last_seen", is_bot.alias("is_bot"), detection_time.alias("detection_time"))
    kept = sliding.retained_histogram(histogram, verdicts.select("ip", "last_seen"), rule)
    lists = kept.groupBy("ip").agg(
        F.sum("n").alias("n_kept"),
        _times_text(F.collect_list(F.struct(F.col("event_time").alias("t"), F.col("n")))).alias("recent_clicks"),
    ).withColumnRenamed("ip", "k_ip")
    return verdicts.join(lists, F.col("ip").eqNullSafe(F.col("k_ip")), "inner").select(
        "ip", "last_seen", "n_kept", "recent_clicks", "is_bot", "detection_time"
    )


def host_peak_rate(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per host, the most clicks within any closed 10-second span, and where it starts."""
    spans = span_counts(click_histogram(read_click_log(spark, folder)), rule)
    per_host = spans.groupBy("ip").agg(
        F.max(F.struct(F.col("span_count"), F.col("event_time"))).alias("peak"), F.sum("n").alias("clicks")
    )
    return per_host.select(
        "ip",
        F.col("peak.span_count").alias("peak_clicks"),
        F.col("peak.event_time").alias("peak_start"),
        F.col("clicks").cast("bigint"),
    )


def rule_sensitivity(
    spark: SparkSession, folder: str, thresholds: tuple[int, ...] = SENSITIVITY_THRESHOLDS, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """How many hosts the sliding rule flags over the whole history, per click threshold."""
    spans = span_counts(click_histogram(read_click_log(spark, folder)), rule)
    per_host = spans.groupBy("ip").agg(
        F.max("event_time").alias("last_seen"),
        *[latest_burst(spans, n).alias(f"burst_{n}") for n in thresholds],
    )
    flags = []
    for n in thresholds:
        is_bot, _ = verdict_columns(F.col("last_seen"), F.col(f"burst_{n}"), rule)
        flags.append(F.count_if(is_bot).alias(f"flagged_{n}"))
    totals = per_host.agg(*flags)
    stacked = F.array(
        *[F.struct(F.lit(n).cast("int").alias("min_clicks"), F.col(f"flagged_{n}").alias("flagged_hosts")) for n in thresholds]
    )
    return totals.select(F.inline(stacked))


def label_clicks_sliding(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Every click labelled with its host's sliding verdict after its arrival batch."""
    labels = sliding.sliding_labels(read_click_log(spark, folder), rule)
    return labels.select("id", "ip", "event_time", "batch_id", "is_bot", "detection_time")


def label_clicks_tumbling(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Every on-time click labelled with its host's tumbling verdict after its batch."""
    labels = tumbling.tumbling_labels(read_click_log(spark, folder), rule)
    return labels.select("id", "ip", "event_time", "batch_id", "is_bot")


def label_clicks_asof(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Every click labelled by its host's clicks up to its own event time, batches aside."""
    return asof.asof_labels(read_click_log(spark, folder), rule).select(
        "id", "ip", "event_time", "is_bot", "detection_time"
    )


def drop_late_clicks(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Clicks not behind the global watermark of their micro-batch, with that watermark."""
    return tumbling.on_time_clicks(read_click_log(spark, folder), rule).select(
        "id", "ip", "event_time", "batch_id", "watermark"
    )


def late_click_report(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per micro-batch: its watermark and how many clicks fall behind it."""
    marked = tumbling.with_watermark(read_click_log(spark, folder), rule)
    late = F.col("event_time").isNotNull() & F.col("late")
    return marked.groupBy("batch_id").agg(
        F.first("watermark").alias("watermark"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_time").isNull()).alias("null_time_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.col("watermark") - F.col("event_time"))).alias("max_lateness_ms"),
    )


def merge_window_state(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """The tumbling detector's buckets after all batches: count, last click and flag."""
    kept = tumbling.on_time_clicks(read_click_log(spark, folder), rule)
    flags = tumbling.bucket_flags(tumbling.bucket_counts(kept, rule), last_seen_per_host(kept), rule)
    return flags.select("ip", "window_start", "n_clicks", "last_click", F.col("live").alias("flagged"))


def evict_idle_hosts(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Which hosts' tumbling state is evicted once the watermark passes last click plus retention."""
    clicks = read_click_log(spark, folder)
    kept = tumbling.on_time_clicks(clicks, rule)
    final_mark = clicks.select((F.max("event_time") - rule.watermark_ms).alias("m")).scalar()
    per_host = last_seen_per_host(kept)
    return per_host.select(
        "ip",
        "last_seen",
        final_mark.alias("final_watermark"),
        F.coalesce(final_mark > F.col("last_seen") + rule.retention_ms, F.lit(False)).alias("evicted"),
    )


def sliding_batch_verdicts(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    return sliding.batch_verdicts(click_histogram(clicks, "batch_id"), rule)


def compare_detector_verdicts(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Host batches where the sliding and the tumbling detectors disagree."""
    clicks = read_click_log(spark, folder)
    slide = sliding_batch_verdicts(clicks, rule).select("ip", "batch_id", F.col("is_bot").alias("sliding_is_bot"))
    tumble = tumbling.batch_verdicts(tumbling.on_time_clicks(clicks, rule), rule).select(
        F.col("ip").alias("t_ip"), F.col("batch_id").alias("t_batch"), F.col("is_bot").alias("tumbling_is_bot")
    )
    joined = slide.join(
        tumble, F.col("ip").eqNullSafe(F.col("t_ip")) & (F.col("batch_id") == F.col("t_batch")), "left"
    )
    return joined.where(~F.col("sliding_is_bot").eqNullSafe(F.col("tumbling_is_bot"))).select(
        "ip", "batch_id", "sliding_is_bot", "tumbling_is_bot"
    )


def detection_episodes(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Ban episodes: maximal runs of a host's consecutive flagged batches."""
    clicks = read_click_log(spark, folder)
    histogram = click_histogram(clicks, "batch_id")
    verdicts = sliding.batch_verdicts(histogram, rule)
    rows = histogram.groupBy("ip", "batch_id").agg(F.sum("n").alias("clicks")).withColumnRenamed(
        "ip", "r_ip"
    ).withColumnRenamed("batch_id", "r_batch")
    per = verdicts.join(rows, F.col("ip").eqNullSafe(F.col("r_ip")) & (F.col("batch_id") == F.col("r_batch")))
    ordered = Window.partitionBy("ip").orderBy("batch_id")
    runs = per.withColumn("pos", F.row_number().over(ordered)).where("is_bot")
    runs = runs.withColumn("run", F.col("pos") - F.row_number().over(ordered))
    return runs.groupBy("ip", "run").agg(
        F.min("batch_id").alias("start_batch"),
        F.max("batch_id").alias("end_batch"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.min_by("detection_time", "batch_id").alias("first_detection"),
        F.max_by("detection_time", "batch_id").alias("last_detection"),
    ).drop("run")
