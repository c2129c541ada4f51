"""Reference SQL (DuckDB dialect) stating what the detection jobs return.

Each constant is a brute-force statement of one job, written from the rule's
definition with self-joins instead of the scalable plan; the tests run it over
small tables (registered as views under their table names) and compare.
"""

# Timed clicks, numbered so repeated rows stay distinct.
TIMED_CLICKS = """
timed AS (
  SELECT *, row_number() OVER () AS rid FROM click_log WHERE event_time IS NOT NULL
)"""

# Sliding verdict per (host, batch): history of batches <= b, retention, latest burst.
SLIDING_VERDICTS = TIMED_CLICKS + """,
host_batches AS (SELECT DISTINCT ip, batch_id FROM timed),
history AS (
  SELECT hb.ip, hb.batch_id, c.event_time AS t
  FROM host_batches hb JOIN timed c ON c.ip IS NOT DISTINCT FROM hb.ip AND c.batch_id <= hb.batch_id
),
last_seen AS (SELECT ip, batch_id, max(t) AS l FROM history GROUP BY ip, batch_id),
kept AS (
  SELECT h.ip, h.batch_id, h.t, s.l FROM history h
  JOIN last_seen s ON s.ip IS NOT DISTINCT FROM h.ip AND s.batch_id = h.batch_id
  WHERE h.t >= s.l - 600000
),
starts AS (SELECT DISTINCT ip, batch_id, t AS a, l FROM kept),
spans AS (
  SELECT s.ip, s.batch_id, s.a, s.l, count(*) AS cnt, max(k.t) AS last
  FROM starts s JOIN kept k
    ON k.ip IS NOT DISTINCT FROM s.ip AND k.batch_id = s.batch_id AND k.t BETWEEN s.a AND s.a + 10000
  GROUP BY s.ip, s.batch_id, s.a, s.l
),
best AS (
  SELECT ip, batch_id, l, max(a) FILTER (WHERE cnt >= 20) AS a,
         arg_max(last, a) FILTER (WHERE cnt >= 20) AS last
  FROM spans GROUP BY ip, batch_id, l
),
verdicts AS (
  SELECT ip, batch_id, l AS last_seen,
         coalesce(a IS NOT NULL AND last > l - 600000, false) AS is_bot,
         CASE WHEN a IS NOT NULL AND last > l - 600000 THEN last END AS detection_time
  FROM best
),
labels AS (
  SELECT c.*, v.is_bot, v.detection_time FROM timed c
  JOIN verdicts v ON v.ip IS NOT DISTINCT FROM c.ip AND v.batch_id = c.batch_id
)"""

# Whole-history sliding verdict per host.
WHOLE_HISTORY_SPANS = TIMED_CLICKS + """,
last_seen AS (SELECT ip, max(event_time) AS l FROM timed GROUP BY ip),
kept AS (
  SELECT c.ip, c.event_time AS t, s.l FROM timed c JOIN last_seen s ON s.ip IS NOT DISTINCT FROM c.ip
  WHERE c.event_time >= s.l - 600000
),
spans AS (
  SELECT s.ip, s.t AS a, s.l, count(*) AS cnt, max(k.t) AS last
  FROM (SELECT DISTINCT ip, t, l FROM kept) s JOIN kept k
    ON k.ip IS NOT DISTINCT FROM s.ip AND k.t BETWEEN s.t AND s.t + 10000
  GROUP BY s.ip, s.t, s.l
)"""

# Watermark per batch and the on-time clicks of the tumbling detector (needs ``timed``).
ON_TIME_BODY = """
batch_max AS (SELECT batch_id, max(event_time) AS m FROM click_log GROUP BY batch_id),
marks AS (
  SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS watermark
  FROM batch_max
),
on_time AS (
  SELECT c.*, w.watermark FROM timed c JOIN marks w USING (batch_id)
  WHERE w.watermark IS NULL OR c.event_time > w.watermark
)"""

ON_TIME_CLICKS = TIMED_CLICKS + "," + ON_TIME_BODY

# Tumbling verdict per (host, batch) over the on-time clicks (needs ``on_time``).
TUMBLING_BODY = """
t_host_batches AS (SELECT DISTINCT ip, batch_id FROM on_time),
t_history AS (
  SELECT hb.ip, hb.batch_id, c.event_time AS t
  FROM t_host_batches hb JOIN on_time c ON c.ip IS NOT DISTINCT FROM hb.ip AND c.batch_id <= hb.batch_id
),
t_last_seen AS (SELECT ip, batch_id, max(t) AS l FROM t_history GROUP BY ip, batch_id),
t_buckets AS (
  SELECT ip, batch_id, t - (((t % 10000) + 10000) % 10000) AS b, count(*) AS cnt, max(t) AS last
  FROM t_history GROUP BY ALL
),
tverdicts AS (
  SELECT s.ip, s.batch_id, coalesce(bool_or(k.cnt >= 20 AND k.last > s.l - 600000), false) AS is_bot
  FROM t_last_seen s JOIN t_buckets k ON k.ip IS NOT DISTINCT FROM s.ip AND k.batch_id = s.batch_id
  GROUP BY s.ip, s.batch_id
)"""

TUMBLING_VERDICTS = ON_TIME_CLICKS + "," + TUMBLING_BODY

HOST_BATCH_CLICKS_SQL = "WITH " + TIMED_CLICKS + """
SELECT ip, batch_id, count(*) AS n_clicks,
       string_agg(CAST(event_time AS VARCHAR), ',' ORDER BY event_time) AS click_times,
       min(event_time) AS first_time, max(event_time) AS last_time, count(DISTINCT id) AS n_ids
FROM timed GROUP BY ip, batch_id"""

HOST_BUCKET_COUNTS_SQL = "WITH " + TIMED_CLICKS + """
SELECT ip, batch_id, event_time - (((event_time % 10000) + 10000) % 10000) AS window_start,
       count(*) AS n_clicks, max(event_time) AS last_click
FROM timed GROUP BY ALL"""

HOST_LAST_SEEN_SQL = "WITH " + TIMED_CLICKS + """,
per_batch AS (SELECT ip, batch_id, max(event_time) AS batch_max FROM timed GROUP BY ip, batch_id)
SELECT ip, batch_id,
       max(batch_max) OVER (PARTITION BY ip ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS last_seen, batch_max
FROM per_batch"""

RETAIN_RECENT_CLICKS_SQL = "WITH " + TIMED_CLICKS + """,
last_seen AS (SELECT ip, max(event_time) AS l FROM timed GROUP BY ip)
SELECT c.id, c.ip, c.event_time, c.batch_id FROM timed c
JOIN last_seen s ON s.ip IS NOT DISTINCT FROM c.ip WHERE c.event_time >= s.l - 600000"""

CLICKS_IN_SPAN_SQL = "WITH " + TIMED_CLICKS + """
SELECT a.id, a.ip, a.event_time, count(*) AS span_count, max(b.event_time) AS span_last
FROM timed a JOIN timed b
  ON b.ip IS NOT DISTINCT FROM a.ip AND b.event_time BETWEEN a.event_time AND a.event_time + 10000
GROUP BY a.rid, a.id, a.ip, a.event_time"""

DETECT_BOTS_SLIDING_SQL = "WITH " + WHOLE_HISTORY_SPANS + """,
best AS (
  SELECT ip, l, max(a) FILTER (WHERE cnt >= 20) AS a, arg_max(last, a) FILTER (WHERE cnt >= 20) AS last
  FROM spans GROUP BY ip, l
)
SELECT ip, l AS last_seen, coalesce(a IS NOT NULL AND last > l - 600000, false) AS is_bot,
       CASE WHEN a IS NOT NULL AND last > l - 600000 THEN last END AS detection_time
FROM best"""

DETECT_BOTS_TUMBLING_SQL = "WITH " + TIMED_CLICKS + """,
b AS (
  SELECT ip, event_time - (((event_time % 10000) + 10000) % 10000) AS window_start,
         count(*) AS n_clicks, max(event_time) AS last_click
  FROM timed GROUP BY ALL
)
SELECT ip, window_start, n_clicks, last_click, n_clicks >= 20 AS flagged,
       CASE WHEN n_clicks >= 20 THEN last_click END AS detection_time
FROM b"""

HOST_VERDICT_SQL = "WITH " + TIMED_CLICKS + """,
last_seen AS (SELECT ip, max(event_time) AS l FROM timed GROUP BY ip),
b AS (
  SELECT ip, event_time - (((event_time % 10000) + 10000) % 10000) AS ws, count(*) AS n, max(event_time) AS last
  FROM timed GROUP BY ALL
)
SELECT b.ip, bool_or(b.n >= 20 AND b.last > s.l - 600000) AS is_bot,
       count(*) FILTER (WHERE b.n >= 20 AND b.last > s.l - 600000) AS live_buckets,
       count(*) FILTER (WHERE b.n >= 20) AS flagged_buckets
FROM b JOIN last_seen s ON s.ip IS NOT DISTINCT FROM b.ip GROUP BY b.ip"""

ASSIGN_TUMBLING_WINDOW_SQL = "WITH " + TIMED_CLICKS + """
SELECT id, ip, event_time, event_time - (((event_time % 10000) + 10000) % 10000) AS window_start,
       event_time - (((event_time % 10000) + 10000) % 10000) + 10000 AS window_end
FROM timed"""

HOST_STATE_SNAPSHOT_SQL = "WITH " + WHOLE_HISTORY_SPANS + """,
best AS (
  SELECT ip, l, max(a) FILTER (WHERE cnt >= 20) AS a, arg_max(last, a) FILTER (WHERE cnt >= 20) AS last
  FROM spans GROUP BY ip, l
),
lists AS (
  SELECT ip, count(*) AS n_kept, string_agg(CAST(t AS VARCHAR), ',' ORDER BY t) AS recent_clicks
  FROM kept GROUP BY ip
)
SELECT b.ip, b.l AS last_seen, k.n_kept, k.recent_clicks,
       coalesce(b.a IS NOT NULL AND b.last > b.l - 600000, false) AS is_bot,
       CASE WHEN b.a IS NOT NULL AND b.last > b.l - 600000 THEN b.last END AS detection_time
FROM best b JOIN lists k ON k.ip IS NOT DISTINCT FROM b.ip"""

HOST_PEAK_RATE_SQL = "WITH " + TIMED_CLICKS + """,
spans AS (
  SELECT s.ip, s.t AS a, count(*) AS cnt
  FROM (SELECT DISTINCT ip, event_time AS t FROM timed) s JOIN timed k
    ON k.ip IS NOT DISTINCT FROM s.ip AND k.event_time BETWEEN s.t AND s.t + 10000
  GROUP BY s.ip, s.t
),
peak AS (SELECT ip, max(cnt) AS peak_clicks FROM spans GROUP BY ip),
total AS (SELECT ip, count(*) AS clicks FROM timed GROUP BY ip)
SELECT p.ip, p.peak_clicks, max(s.a) AS peak_start, t.clicks
FROM peak p
JOIN spans s ON s.ip IS NOT DISTINCT FROM p.ip AND s.cnt = p.peak_clicks
JOIN total t ON t.ip IS NOT DISTINCT FROM p.ip
GROUP BY p.ip, p.peak_clicks, t.clicks"""

RULE_SENSITIVITY_SQL = "WITH " + WHOLE_HISTORY_SPANS + """,
thresholds AS (SELECT unnest([5, 10, 15, 20, 25, 30, 40]) AS n),
best AS (
  SELECT th.n, s.ip, s.l, max(s.a) FILTER (WHERE s.cnt >= th.n) AS a,
         arg_max(s.last, s.a) FILTER (WHERE s.cnt >= th.n) AS last
  FROM spans s, thresholds th GROUP BY th.n, s.ip, s.l
)
SELECT CAST(n AS INTEGER) AS min_clicks, count(*) FILTER (WHERE a IS NOT NULL AND last > l - 600000) AS flagged_hosts
FROM best GROUP BY n"""

LABEL_CLICKS_SLIDING_SQL = "WITH " + SLIDING_VERDICTS + """
SELECT id, ip, event_time, batch_id, is_bot, detection_time FROM labels"""

LABEL_CLICKS_TUMBLING_SQL = "WITH " + TUMBLING_VERDICTS + """
SELECT c.id, c.ip, c.event_time, c.batch_id, v.is_bot FROM on_time c
JOIN tverdicts v ON v.ip IS NOT DISTINCT FROM c.ip AND v.batch_id = c.batch_id"""

DROP_LATE_CLICKS_SQL = "WITH " + ON_TIME_CLICKS + """
SELECT id, ip, event_time, batch_id, watermark FROM on_time"""

LATE_CLICK_REPORT_SQL = """WITH batch_max AS (SELECT batch_id, max(event_time) AS m FROM click_log GROUP BY batch_id),
marks AS (
  SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS watermark
  FROM batch_max
)
SELECT c.batch_id, any_value(w.watermark) AS watermark, count(*) AS rows,
       count(*) FILTER (WHERE c.event_time IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE c.event_time <= w.watermark) AS late_rows,
       max(w.watermark - c.event_time) FILTER (WHERE c.event_time <= w.watermark) AS max_lateness_ms
FROM click_log c JOIN marks w USING (batch_id) GROUP BY c.batch_id"""

MERGE_WINDOW_STATE_SQL = "WITH " + ON_TIME_CLICKS + """,
last_seen AS (SELECT ip, max(event_time) AS l FROM on_time GROUP BY ip),
b AS (
  SELECT ip, event_time - (((event_time % 10000) + 10000) % 10000) AS window_start,
         count(*) AS n_clicks, max(event_time) AS last_click
  FROM on_time GROUP BY ALL
)
SELECT b.ip, b.window_start, b.n_clicks, b.last_click, b.n_clicks >= 20 AND b.last_click > s.l - 600000 AS flagged
FROM b JOIN last_seen s ON s.ip IS NOT DISTINCT FROM b.ip"""

EVICT_IDLE_HOSTS_SQL = "WITH " + ON_TIME_CLICKS + """,
final_mark AS (SELECT max(event_time) - 600000 AS fw FROM click_log)
SELECT ip, max(event_time) AS last_seen, any_value(fw) AS final_watermark,
       coalesce(any_value(fw) > max(event_time) + 600000, false) AS evicted
FROM on_time, final_mark GROUP BY ip"""

COMPARE_DETECTOR_VERDICTS_SQL = "WITH " + SLIDING_VERDICTS + "," + ON_TIME_BODY + "," + TUMBLING_BODY + """
SELECT v.ip, v.batch_id, v.is_bot AS sliding_is_bot, t.is_bot AS tumbling_is_bot
FROM verdicts v LEFT JOIN tverdicts t ON t.ip IS NOT DISTINCT FROM v.ip AND t.batch_id = v.batch_id
WHERE v.is_bot IS DISTINCT FROM t.is_bot"""

DETECTION_EPISODES_SQL = "WITH " + SLIDING_VERDICTS + """,
per AS (
  SELECT v.ip, v.batch_id, v.is_bot, v.detection_time,
         (SELECT count(*) FROM timed c WHERE c.ip IS NOT DISTINCT FROM v.ip AND c.batch_id = v.batch_id) AS clicks,
         row_number() OVER (PARTITION BY v.ip ORDER BY v.batch_id) AS pos
  FROM verdicts v
),
runs AS (
  SELECT *, pos - row_number() OVER (PARTITION BY ip ORDER BY batch_id) AS run FROM per WHERE is_bot
)
SELECT ip, min(batch_id) AS start_batch, max(batch_id) AS end_batch, count(*) AS batches,
       sum(clicks) AS clicks, arg_min(detection_time, batch_id) AS first_detection,
       arg_max(detection_time, batch_id) AS last_detection
FROM runs GROUP BY ip, run"""
