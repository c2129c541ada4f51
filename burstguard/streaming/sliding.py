"""The streaming sliding detector: per-host state across micro-batches.

A micro-batch works on two levels.  Spark sums its clicks by host, arrival batch and
millisecond; only these sums meet the hosts' state, which gives a verdict per host and
batch; the verdicts are then joined back to the clicks.  However hot a host is, no task
gathers its clicks.

The state of a host is its retained click histogram: the distinct click times within
retention of its last-seen time, with their counts, so it is bounded by the retention period
in milliseconds.  There is no watermark and no timeout: late clicks are always labelled,
as the detector's rule asks.  The states lie in a layered table, of which a micro-batch reads
and writes only the buckets of its hosts.

A micro-batch may carry several arrival batches (``batch_id``); they are walked in rising
order with one decision per (host, batch_id), so the labels equal those of a run with one
arrival batch per micro-batch.

The query checkpoints its read position beside the states, so a stopped query restarts where
it left off with the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstguard.operators.sliding import timed_clicks
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.streaming.host_steps import HOSTS_SCHEMA, host_steps, with_verdicts
from burstguard.streaming.layers import LayeredTable, epoch_folder
from burstguard.streaming.snapshots import start_batches
from burstguard.streaming.sources import POSITION_COLUMNS, REJECT_COLUMNS


def host_table(spark: SparkSession, checkpoint: str) -> LayeredTable:
    """The hosts' state (HOSTS_SCHEMA) of the stream that uses ``checkpoint``."""
    return LayeredTable(spark, f"{checkpoint}/hosts", HOSTS_SCHEMA, ["ip"])


def start_label_stream(
    clicks: DataFrame,
    sink_path: str,
    checkpoint: str,
    rule: Rule = DEFAULT_RULE,
    available_now: bool = True,
    then: Callable[[DataFrame, int], None] | None = None,
    rejects_path: str | None = None,
) -> StreamingQuery:
    """Run the sliding detector; labels go to one folder per micro-batch under ``sink_path``.

    Each timed click keeps its columns and gets ``is_bot`` and ``detection_time``, its host's
    verdict after the arrival batch, ``changed`` (the verdict differs from the host's previous
    one) and ``retained`` (clicks the host's state holds now).  A retried micro-batch finds the
    same state and overwrites its own folders, so no click is lost or doubled.

    ``then(labels, epoch)`` can add a further step to each micro-batch.  It is repeated when the
    micro-batch is.

    With ``rejects_path`` the invalid messages of a stream that keeps them
    (``sources.strict_click_stream``) go to one folder per micro-batch there, with position,
    text and reason.  So one pass over the messages accounts for all of them.
    """
    hosts = host_table(clicks.sparkSession, checkpoint)

    def process(batch: DataFrame, epoch: int) -> None:
        hosts.begin(epoch)
        timed = timed_clicks(batch.drop(*REJECT_COLUMNS))
        steps = host_steps(timed, hosts.before(epoch, timed), rule).persist()
        labels = with_verdicts(timed, steps)
        labels.write.mode("overwrite").parquet(epoch_folder(sink_path, epoch))
        hosts.change(steps.where(F.col("times").isNotNull()), epoch)
        steps.unpersist()
        if then is not None:
            then(batch.sparkSession.read.schema(labels.schema).parquet(epoch_folder(sink_path, epoch)), epoch)

    def reject(messages: DataFrame, epoch: int) -> None:
        rows = messages.select(*POSITION_COLUMNS, *REJECT_COLUMNS)
        rows.write.mode("overwrite").parquet(epoch_folder(rejects_path, epoch))

    return start_batches(clicks, process, checkpoint, available_now, None if rejects_path is None else reject)


def host_states(hosts: DataFrame) -> DataFrame:
    """What the detector knows of each host: its last click, kept clicks and verdict."""
    kept = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    return hosts.select("ip", F.array_max("times").alias("last_seen"), kept.alias("retained_clicks"), "is_bot")


def state_size(labels: DataFrame, batches: DataFrame) -> DataFrame:
    """Hosts and clicks that the detector's state held after each arrival batch.

    ``labels`` is the detector's output and ``batches`` lists the arrival batches
    (``batch_id``), those without a timed click included.  Hosts stay in the state for
    good, so each batch adds its new hosts and what its hosts' clicks rose or fell by.
    """
    held = labels.groupBy("ip", "batch_id").agg(F.max("retained").alias("retained"))
    before = F.lag("retained").over(Window.partitionBy("ip").orderBy("batch_id"))
    steps = held.select("batch_id", before.isNull().cast("long").alias("hosts"), (F.col("retained") - F.coalesce(before, F.lit(0))).alias("clicks"))
    changes = steps.groupBy("batch_id").agg(F.sum("hosts").alias("hosts"), F.sum("clicks").alias("clicks"))
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # one row per batch
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    every = batches.select("batch_id").distinct().join(changes, "batch_id", "left")
    return every.select("batch_id", total("hosts").alias("hosts"), total("clicks").alias("retained_clicks"))
