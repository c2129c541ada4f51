"""Streaming detectors whose state lives in snapshot tables, driven by ``foreachBatch``.

Each micro-batch runs as an ordinary batch job: it reads the newest complete
state snapshot written before it, labels its clicks with the batch operators,
and writes its labels and a new complete snapshot, both into folders named by
the micro-batch's epoch id and overwritten as a whole.  A retried micro-batch
(after a task, executor or driver failure) therefore rewrites the same folders
with the same rows, and the stream's checkpoint decides which epochs count as
committed, so every labelled click lands in the sink exactly once.

Two detectors use this layout:

* the **tumbling** detector, whose watermark is global over all hosts, so the
  late-click cut-off of each arrival batch needs every host's clicks of the
  earlier batches, including those earlier in the same micro-batch;
* the **state-table** detector, whose host state is the shared
  ``ip -> state_json`` table that other jobs read and maintain.  Its micro-batches write
  only the entries of their own hosts, as a new layer over the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from burstguard.functions.state_json import encode_state
from burstguard.operators import sliding, tumbling
from burstguard.plans.state_table import decodable, hosts_of, maintained_table
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.sources.tables import HOST_STATES_SCHEMA
from burstguard.streaming.deliveries import POSITION, first_deliveries, in_blocks, seen_offsets, with_offsets
from burstguard.streaming.host_steps import host_steps, small_side
from burstguard.streaming.layers import LayeredTable, epoch_folder

BUCKET_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("n_clicks", T.LongType()),
        T.StructField("last_click", T.LongType()),
        T.StructField("last_seen", T.LongType()),
        T.StructField("seen_max", T.LongType()),
    ]
)


def newest_snapshot(spark: SparkSession, root: str, epoch: int, schema: T.StructType) -> DataFrame | None:
    """The newest complete snapshot under ``root`` written by an epoch before ``epoch``.

    Snapshots are folders ``epoch=N``; a stream only goes on to the next epoch once
    the write of the one before is complete.  That one is looked up directly; all
    are listed only where it is missing, as when the caller asks for the newest of all.
    """
    try:
        return spark.read.schema(schema).parquet(epoch_folder(root, epoch - 1))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    try:
        table = spark.read.schema(schema).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if "epoch" not in table.columns:
        return None
    latest = table.where(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
    if latest is None:
        return None
    return spark.read.schema(schema).parquet(epoch_folder(root, latest))


# ---------------------------------------------------------------------------
# Tumbling detector


def tumbling_micro_batch(
    clicks: DataFrame, state: DataFrame | None, rule: Rule = DEFAULT_RULE
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Label one micro-batch with the tumbling rule.

    Returns ``(labels, new_state, monitor, closed)``.  ``monitor`` has one row
    per arrival batch: its watermark, rows, late rows and distinct hosts among
    the late rows.  ``closed`` holds the buckets whose end the watermark passed
    during this micro-batch: their counts are final, and each bucket closes in
    exactly one micro-batch because the watermark only rises.

    ``state`` rows hold a host's bucket (``window_start``, ``n_clicks``,
    ``last_click``), its ``last_seen`` and the global ``seen_max`` (largest
    click time of all earlier batches); a host with no live bucket keeps a row
    with a null bucket.
    """
    seen_before = None
    seed_buckets = seed_hosts = None
    if state is not None:
        seen_before = state.agg(F.max("seen_max")).first()[0]
        seed_buckets = state.where(F.col("window_start").isNotNull()).select(
            "ip", "window_start", "n_clicks", "last_click"
        )
        seed_hosts = state.select("ip", "last_seen").distinct()
    per_batch = clicks.groupBy("batch_id").agg(F.max("event_time").alias("batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("batch_max").over(earlier)
    if seen_before is not None:
        prior = F.greatest(prior, F.lit(seen_before))
    marks = per_batch.select(F.col("batch_id").alias("wm_batch"), (prior - rule.watermark_ms).alias("watermark"))
    joined = clicks.join(marks, F.col("batch_id") == F.col("wm_batch"), "left").drop("wm_batch")
    kept = joined.where(
        F.col("event_time").isNotNull() & (F.col("watermark").isNull() | (F.col("event_time") > F.col("watermark")))
    )
    verdicts = tumbling.batch_verdicts(kept, rule, seed_buckets, seed_hosts).select(
        F.col("ip").alias("v_ip"), F.col("batch_id").alias("v_batch"), "is_bot"
    )
    labels = kept.join(
        verdicts, F.col("ip").eqNullSafe(F.col("v_ip")) & (F.col("batch_id") == F.col("v_batch")), "left"
    ).select(*clicks.columns, "watermark", F.coalesce(F.col("is_bot"), F.lit(False)).alias("is_bot"))

    seen_now = clicks.agg(F.max("event_time")).first()[0]
    known = [v for v in (seen_before, seen_now) if v is not None]
    seen_max = max(known) if known else None
    fresh = tumbling.bucket_counts(kept, rule)
    buckets = fresh if seed_buckets is None else fresh.unionByName(seed_buckets)
    buckets = buckets.groupBy("ip", "window_start").agg(
        F.sum("n_clicks").cast("bigint").alias("n_clicks"), F.max("last_click").alias("last_click")
    )
    hosts = kept.select("ip", F.col("event_time").alias("last_seen"))
    if seed_hosts is not None:
        hosts = hosts.unionByName(seed_hosts)
    hosts = hosts.groupBy("ip").agg(F.max("last_seen").alias("last_seen"))
    mark_after = None if seen_max is None else seen_max - rule.watermark_ms
    if mark_after is not None:
        # Evict hosts the watermark has passed by more than the retention period.
        hosts = hosts.where(F.col("last_seen") + rule.retention_ms >= F.lit(mark_after))
    joined_state = hosts.join(buckets.withColumnRenamed("ip", "b_ip"), F.col("ip").eqNullSafe(F.col("b_ip")), "left")
    # A bucket can still matter while it may be live or may still receive on-time clicks.
    useful = (F.col("last_click") > F.col("last_seen") - rule.retention_ms) | (
        F.lit(mark_after).isNull() | (F.col("window_start") + rule.window_ms > F.lit(mark_after))
    )
    state_rows = joined_state.select(
        "ip",
        F.when(useful, F.col("window_start")).alias("window_start"),
        F.when(useful, F.col("n_clicks")).alias("n_clicks"),
        F.when(useful, F.col("last_click")).alias("last_click"),
        "last_seen",
        F.lit(seen_max).cast("bigint").alias("seen_max"),
    ).dropDuplicates()
    if seen_max is not None:
        # One row that keeps the global maximum even when no host is left.
        state_rows = state_rows.unionByName(
            clicks.sparkSession.createDataFrame([(None, None, None, None, None, seen_max)], BUCKET_STATE_SCHEMA)
        )
    late = F.col("event_time").isNotNull() & F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    monitor = joined.groupBy("batch_id").agg(
        F.first("watermark").alias("watermark"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        (F.count_distinct(F.when(late, F.col("ip"))) + F.max(F.when(late & F.col("ip").isNull(), 1).otherwise(0))).alias(
            "late_hosts"
        ),
    )
    mark_before = None if seen_before is None else seen_before - rule.watermark_ms
    window_end = F.col("window_start") + rule.window_ms
    passed = F.lit(False) if mark_after is None else window_end <= F.lit(mark_after)
    if mark_before is not None:
        passed = passed & (window_end > F.lit(mark_before))
    closed = buckets.where(passed).select("ip", "window_start", "n_clicks", "last_click")
    return labels, state_rows, monitor, closed


def open_buckets(state: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Buckets of a state snapshot whose end the watermark has not passed yet."""
    mark = state.select((F.max("seen_max") - rule.watermark_ms).alias("mark")).scalar()
    return state.where(F.col("window_start") + rule.window_ms > mark).select(
        "ip", "window_start", "n_clicks", "last_click"
    )


def start_batches(
    rows: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
    unwanted: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Run ``process(batch, epoch)`` for every micro-batch, reading its source only once.

    Messages, known by their log position, are passed on at their first delivery only, and
    only if their column ``wanted`` is true, where there is one; ``unwanted`` gets the others.
    With ``available_now`` the stream stops after the rows present at its start.
    """
    seen = seen_offsets(rows.sparkSession, f"{checkpoint}/seen-offsets") if set(POSITION) <= set(rows.columns) else None

    def once(batch: DataFrame, epoch: int) -> None:
        known = None
        if seen is not None:
            batch.persist()
            seen.begin(epoch)
            known = seen.before(epoch, in_blocks(batch))
            delivered, batch = batch, first_deliveries(batch, known)
        fresh = batch.persist()
        if "wanted" in fresh.columns:
            batch = fresh.where("wanted").drop("wanted")
        try:
            process(batch, epoch)
            if unwanted is not None:
                unwanted(fresh.where(~F.col("wanted")), epoch)
            if seen is not None:
                seen.change(with_offsets(known, fresh), epoch)
        finally:
            fresh.unpersist()
            if seen is not None:
                delivered.unpersist()

    writer = rows.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_tumbling_stream(
    clicks: DataFrame,
    sink_root: str,
    state_root: str,
    checkpoint: str,
    rule: Rule = DEFAULT_RULE,
    monitor_root: str | None = None,
    closed_root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the tumbling detector; labels go to ``sink_root/epoch=N`` folders.

    With ``monitor_root``, each epoch also writes its late-click monitor rows;
    with ``closed_root``, the buckets that became final in it.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        state = newest_snapshot(spark, state_root, epoch, BUCKET_STATE_SCHEMA)
        labels, new_state, monitor, closed = tumbling_micro_batch(batch, state, rule)
        labels.write.mode("overwrite").parquet(epoch_folder(sink_root, epoch))
        if monitor_root is not None:
            monitor.write.mode("overwrite").parquet(epoch_folder(monitor_root, epoch))
        if closed_root is not None:
            closed.write.mode("overwrite").parquet(epoch_folder(closed_root, epoch))
        new_state.write.mode("overwrite").parquet(epoch_folder(state_root, epoch))

    return start_batches(clicks, process, checkpoint, available_now)


# ---------------------------------------------------------------------------
# State-table detector


def state_table_steps(clicks: DataFrame, table: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """What :func:`host_steps` gives for one micro-batch whose hosts start from the host state table.

    Both results of the micro-batch come from it, so a caller who needs both persists it.
    """
    once = F.array_repeat(F.lit(1).cast("long"), F.size("recent_clicks"))
    touched = table.join(hosts_of(clicks), F.col("ip").eqNullSafe(F.col("host")), "left_semi")
    stored = decodable(touched).select("ip", F.col("recent_clicks").alias("times"), once.alias("counts"), "is_bot")
    return host_steps(sliding.timed_clicks(clicks), stored, rule)


def state_table_results(clicks: DataFrame, steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(labels, new entries of its hosts)`` of a micro-batch, from :func:`state_table_steps`."""
    flagged = steps.where(F.col("batch_id").isNotNull() & F.col("is_bot")).select("ip", "batch_id", "is_bot", "detection_time")
    labels = sliding.label_by_batch(clicks, small_side(flagged))
    repeated = F.zip_with("times", "counts", lambda time, n: F.array_repeat(time, n.cast("int")))
    states = steps.where(F.col("times").isNotNull()).withColumn("recent_clicks", F.flatten(repeated))
    return labels, states.select("ip", encode_state().alias("state_json"))


def host_table(spark: SparkSession, table_root: str, initial_table: DataFrame | None = None, rule: Rule = DEFAULT_RULE) -> LayeredTable:
    """The host state table that a stream keeps under ``table_root``.

    Every micro-batch leaves a complete version of it: its hosts' new entries over all others.
    The clicks without an ip have an entry of their own, which :func:`latest_table` leaves out.
    """
    initial = None if initial_table is None else maintained_table(initial_table, rule)
    return LayeredTable(spark, table_root, HOST_STATES_SCHEMA, ["ip"], initial)


def start_state_table_stream(
    clicks: DataFrame,
    initial_table: DataFrame,
    sink_root: str,
    table_root: str,
    checkpoint: str,
    rule: Rule = DEFAULT_RULE,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the state-table detector; each epoch writes its labels and its hosts' table entries."""
    table = host_table(clicks.sparkSession, table_root, initial_table, rule)

    def process(batch: DataFrame, epoch: int) -> None:
        table.begin(epoch)
        steps = state_table_steps(batch, table.before(epoch, batch), rule).persist()
        labels, entries = state_table_results(batch, steps)
        labels.write.mode("overwrite").parquet(epoch_folder(sink_root, epoch))
        table.change(entries, epoch)
        steps.unpersist()

    return start_batches(clicks, process, checkpoint, available_now)


def read_epochs(spark: SparkSession, root: str) -> DataFrame:
    """All epochs' output under ``root`` (the ``epoch`` column names the micro-batch)."""
    return spark.read.parquet(root)


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The shared host state table as the last micro-batch left it."""
    return host_table(spark, root).now().where(F.col("ip").isNotNull())
