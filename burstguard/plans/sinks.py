"""Idempotent sinks for labelled clicks, and restarting from committed offsets.

* Append per batch: the labels are written partitioned by ``batch_id`` with
  dynamic partition overwrite, so rerunning a batch replaces its folder and
  leaves the others alone.
* Upsert by id: a merge into a target table keyed by click id.  The target is
  written as a new version that holds the latest copy of each old and new id, so a
  rerun leaves its rows unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.operators import sliding
from burstguard.plans import ingest
from burstguard.plans.offsets import SLIDING_GROUP, commits_in_force, unconsumed
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.session import scratch_path
from burstguard.sources.tables import (
    CONSUMER_OFFSETS_SCHEMA,
    read_click_log,
    read_click_messages,
    read_consumer_offsets,
)
from burstguard.streaming.sources import arrival_batch

LABELLED_SCHEMA = "id string, type string, ip string, event_time bigint, url string, batch_id bigint, is_bot boolean"
LABELLED_COLUMNS = [field.split()[0] for field in LABELLED_SCHEMA.split(", ")]


def append_by_batch(labels: DataFrame, path: str) -> None:
    """Write labels with one folder per batch; a rerun replaces only its batches' folders."""
    (
        labels.select(*LABELLED_COLUMNS)
        .repartition("batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def append_labelled_clicks(spark: SparkSession, folder: str, target: str | None = None, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Sliding labels of the click log appended to a sink folder per batch, read back."""
    path = target or scratch_path(spark, "labelled-clicks")
    append_by_batch(sliding.sliding_labels(read_click_log(spark, folder), rule), path)
    return spark.read.schema(LABELLED_SCHEMA).parquet(path).select(*LABELLED_COLUMNS)


def latest_per_id(labels: DataFrame) -> DataFrame:
    """One row per click id: the copy from its latest batch."""
    newest = F.max_by(F.struct(*[c for c in LABELLED_COLUMNS if c != "id"]), "batch_id")
    return labels.groupBy("id").agg(newest.alias("row")).select("id", "row.*")


def merge_by_id(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The target after merging ``updates`` by id: the copy of the latest batch stays."""
    fresh = updates.select(*LABELLED_COLUMNS)
    return latest_per_id(fresh if target is None else target.select(*LABELLED_COLUMNS).unionByName(fresh)).select(*LABELLED_COLUMNS)


def read_labelled_by_id(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The newest version of a table keyed by click id, and its number; (None, -1) for a new one."""
    try:
        versions = spark.read.schema(f"{LABELLED_SCHEMA}, version bigint").parquet(target)
        newest = versions.agg(F.max("version")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, -1
    return (None, -1) if newest is None else (versions.where(F.col("version") == newest).drop("version"), newest)


def upsert_labelled_clicks(spark: SparkSession, folder: str, target: str | None = None, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Sliding labels merged into a target table keyed by click id, read back.

    Each merge writes a new version beside the old one (``version=N`` in the target folder),
    so rows that were there stay and a failed merge leaves the table as it was.
    """
    path = target or scratch_path(spark, "labelled-by-id")
    before, version = read_labelled_by_id(spark, path)
    merged = merge_by_id(before, sliding.sliding_labels(read_click_log(spark, folder), rule))
    merged.write.parquet(f"{path}/version={version + 1}")
    return read_labelled_by_id(spark, path)[0]


def restart_from_commits(
    spark: SparkSession, folder: str, commits_target: str | None = None, group: str = SLIDING_GROUP, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Resume the sliding detector from a consumer group's committed offsets.

    Reads only the messages at or after the offsets in force (partitions without
    a commit give nothing), labels the valid ones with fresh state, and then commits
    the next offset of every partition it read to a new commit-log snapshot.  The labels
    are written first, so a failure in between repeats messages but loses none.
    """
    commits = read_consumer_offsets(spark, folder)
    pending = unconsumed(read_click_messages(spark, folder), commits, group)
    clicks = ingest.strict_clicks(pending).withColumn("batch_id", arrival_batch())
    labels = sliding.sliding_labels(clicks, rule).select("kafka_partition", "kafka_offset", "type", "ip", "event_time", "url", "is_bot")
    labels_path = scratch_path(spark, "restarted-labels")
    labels.write.parquet(labels_path)
    done = pending.groupBy("topic", "kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("committed_offset"), F.max("kafka_time").alias("commit_time")
    )
    new_commits = done.select(
        F.lit(group).alias("group_id"), "topic", "kafka_partition", "committed_offset", "commit_time"
    )
    path = commits_target or scratch_path(spark, "consumer-offsets")
    commits.unionByName(new_commits.select(*CONSUMER_OFFSETS_SCHEMA.fieldNames())).write.mode("overwrite").parquet(path)
    return spark.read.schema(labels.schema).parquet(labels_path)


def committed_after_restart(spark: SparkSession, commits_path: str) -> DataFrame:
    """The offsets in force after a restart's commit."""
    return commits_in_force(spark.read.schema(CONSUMER_OFFSETS_SCHEMA).parquet(commits_path))
