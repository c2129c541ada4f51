"""Reference SQL (DuckDB dialect) stating what the consumer-offset jobs return."""

COMMITS_IN_FORCE = """
commits AS (SELECT DISTINCT * FROM consumer_offsets),
in_force AS (
  SELECT group_id, kafka_partition,
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time,
         count(DISTINCT (committed_offset, commit_time)) AS commits,
         max(committed_offset) AS highest
  FROM commits GROUP BY group_id, kafka_partition
)"""

LATEST_COMMITTED_OFFSETS_SQL = "WITH " + COMMITS_IN_FORCE + """
SELECT group_id, kafka_partition, committed_offset, commit_time AT TIME ZONE 'UTC' AS commit_time, commits,
       highest > committed_offset AS rolled_back
FROM in_force"""

CONSUMER_LAG_REPORT_SQL = "WITH " + COMMITS_IN_FORCE + """,
ends AS (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM click_messages GROUP BY kafka_partition)
SELECT f.group_id, f.kafka_partition, f.committed_offset, e.end_offset, e.end_offset - f.committed_offset AS lag
FROM in_force f LEFT JOIN ends e USING (kafka_partition)"""

MESSAGES_AFTER_COMMIT_SQL = "WITH " + COMMITS_IN_FORCE + """,
msgs AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM click_messages)
SELECT m.kafka_partition, m.kafka_offset, m.kafka_time AT TIME ZONE 'UTC' AS kafka_time, m.value
FROM msgs m JOIN in_force f ON f.kafka_partition = m.kafka_partition AND f.group_id = 'detector-state-table'
WHERE m.kafka_offset >= f.committed_offset"""
