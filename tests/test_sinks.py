"""Sinks are idempotent: a rerun leaves the same rows."""

from __future__ import annotations

import tempfile
from collections import Counter

from burstguard.plans import sinks


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_append_by_batch_rerun_replaces(spark, small):
    target = tempfile.mkdtemp(prefix="append-test-") + "/labels"
    first = rows(sinks.append_labelled_clicks(spark, small, target))
    second = rows(sinks.append_labelled_clicks(spark, small, target))
    assert first == second
    assert sum(first.values()) == spark.read.parquet(f"{small}/click_log.parquet").where("event_time is not null").count()


def test_upsert_by_id_one_row_per_id(spark, odd):
    target = tempfile.mkdtemp(prefix="upsert-test-") + "/labels"
    merged = sinks.upsert_labelled_clicks(spark, odd, target)
    assert merged.count() == merged.select("id").distinct().count()
    again = sinks.merge_by_id(merged, merged)
    assert rows(again) == rows(merged)


def test_upsert_keeps_rows_of_a_filled_target(spark, odd):
    target = tempfile.mkdtemp(prefix="upsert-test-") + "/labels"
    old = spark.createDataFrame([("kept", "click", "1", 5, "u", 1, False)], sinks.LABELLED_SCHEMA)
    old.write.parquet(target + "/version=0")
    merged = sinks.upsert_labelled_clicks(spark, odd, target)
    assert merged.where("id = 'kept'").count() == 1
    assert rows(sinks.upsert_labelled_clicks(spark, odd, target)) == rows(merged)


def test_merge_keeps_the_copy_of_the_later_batch(spark):
    late = spark.createDataFrame([("a", "click", "1", 5, "u", 9, True)], sinks.LABELLED_SCHEMA)
    early = spark.createDataFrame([("a", "click", "1", 5, "u", 2, False)], sinks.LABELLED_SCHEMA)
    assert [r.batch_id for r in sinks.merge_by_id(late, early).collect()] == [9]


def test_restart_commits_after_its_labels_are_written(spark, small):
    commits = tempfile.mkdtemp(prefix="commits-test-") + "/commits"
    labels = sinks.restart_from_commits(spark, small, commits)
    after = {r.kafka_partition: r.committed_offset for r in sinks.committed_after_restart(spark, commits).where("group_id = 'detector-stateful'").collect()}
    assert labels.count() and all(r.kafka_offset < after[r.kafka_partition] for r in labels.collect())
