"""Reference SQL (DuckDB dialect) stating what the message-log jobs return."""

# One row per message position, with the strict validity of its value.
VALIDATED_MESSAGES = """
msgs AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM click_messages),
objects AS (
  SELECT *, coalesce(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
            AS is_object
  FROM msgs
),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(value, '$.type') END AS type_kind,
    CASE WHEN is_object THEN json_type(value, '$.ip') END AS ip_kind,
    CASE WHEN is_object THEN json_type(value, '$.url') END AS url_kind,
    CASE WHEN is_object THEN json_type(value, '$.event_time') END AS et_kind,
    CASE WHEN is_object THEN value ->> '$.event_time' END AS et_text,
    CASE WHEN is_object THEN value ->> '$.type' END AS f_type,
    CASE WHEN is_object THEN value ->> '$.ip' END AS f_ip,
    CASE WHEN is_object THEN value ->> '$.url' END AS f_url
  FROM objects
),
checked AS (
  SELECT *,
    CASE WHEN et_kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(et_text AS BIGINT)
         WHEN et_kind = 'VARCHAR' AND regexp_full_match(et_text, '-?[0-9]+') THEN TRY_CAST(et_text AS BIGINT)
    END AS et
  FROM fields
),
validated AS (
  SELECT *,
    is_object AND coalesce(type_kind = 'VARCHAR' AND ip_kind = 'VARCHAR' AND url_kind = 'VARCHAR', false)
    AND et IS NOT NULL AS valid
  FROM checked
)"""

PARSE_CLICKS_STRICT_SQL = "WITH " + VALIDATED_MESSAGES + """
SELECT kafka_partition, kafka_offset, f_type AS type, f_ip AS ip, et AS event_time, f_url AS url
FROM validated WHERE valid"""

PARSE_CLICKS_LENIENT_SQL = "WITH " + VALIDATED_MESSAGES + """
SELECT kafka_partition, kafka_offset, f_type AS type, f_ip AS ip, et AS event_time, f_url AS url
FROM validated WHERE is_object"""

HOUR_START = "date_trunc('hour', kafka_time AT TIME ZONE 'UTC')"

MESSAGE_VALIDITY_BY_HOUR_SQL = "WITH " + VALIDATED_MESSAGES + f""",
paired AS (
  SELECT v.*, p.value AS prev_value FROM validated v
  LEFT JOIN msgs p ON p.kafka_partition = v.kafka_partition AND p.kafka_offset = v.kafka_offset - 1
)
SELECT {HOUR_START} AS hour_start, count(*) AS messages, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE value IS NOT NULL AND value = prev_value) AS retries
FROM paired GROUP BY ALL"""

PRODUCER_RETRY_PAIRS_SQL = """WITH msgs AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM click_messages)
SELECT m.kafka_partition, m.kafka_offset, p.kafka_offset AS prev_offset,
       (epoch_us(m.kafka_time) // 1000) - (epoch_us(p.kafka_time) // 1000) AS gap_ms
FROM msgs m JOIN msgs p ON p.kafka_partition = m.kafka_partition AND p.kafka_offset = m.kafka_offset - 1
WHERE m.value IS NOT NULL AND m.value = p.value"""

NORMALIZE_EVENT_TIME_SQL = "WITH " + VALIDATED_MESSAGES + """
SELECT kafka_partition, kafka_offset, et AS event_time_ms, make_timestamp(et * 1000) AS event_time_ts,
       et AS back_ms, (epoch_us(kafka_time) // 1000) - et AS lag_ms
FROM validated WHERE is_object"""

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
       kafka_time AT TIME ZONE 'UTC' AS kafka_time, msg_key, value
FROM click_messages"""

ARRIVAL_LAG_BY_HOUR_SQL = "WITH " + VALIDATED_MESSAGES + f""",
lags AS (SELECT {HOUR_START} AS hour_start, (epoch_us(kafka_time) // 1000) - et AS lag_ms FROM validated WHERE valid)
SELECT hour_start, count(*) AS messages, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 600000) AS late_10min, count(*) FILTER (WHERE lag_ms < 0) AS ahead
FROM lags GROUP BY hour_start"""
