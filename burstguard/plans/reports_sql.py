"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from burstguard.plans.detection_sql import SLIDING_VERDICTS, TIMED_CLICKS

HOUR = "(event_time - (((event_time % 3600000) + 3600000) % 3600000))"

BILLABLE_CLICKS_REPORT_SQL = "WITH " + SLIDING_VERDICTS + f"""
SELECT url, {HOUR} AS hour_start, count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       count(*) - count(*) FILTER (WHERE is_bot) AS billable_clicks
FROM labels GROUP BY ALL"""

BOT_TRAFFIC_SUMMARY_SQL = "WITH " + SLIDING_VERDICTS + f"""
SELECT {HOUR} AS hour_start, count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       count(DISTINCT coalesce(ip, chr(0) || 'null')) AS hosts,
       count(DISTINCT coalesce(ip, chr(0) || 'null')) FILTER (WHERE is_bot) AS bot_hosts
FROM labels GROUP BY ALL"""

BOT_CLICK_SHARE_BY_HOUR_SQL = "WITH " + SLIDING_VERDICTS + f"""
SELECT {HOUR} AS hour_start, count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       CAST(count(*) FILTER (WHERE is_bot) AS DOUBLE) / count(*) AS bot_share
FROM labels GROUP BY ALL"""

TOP_BOT_HOSTS_SQL = "WITH " + SLIDING_VERDICTS + """,
per_host AS (SELECT ip, count(*) FILTER (WHERE is_bot) AS bot_rows, count(*) AS rows FROM labels GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY bot_rows DESC, ip ASC NULLS LAST) AS INTEGER) AS rank, ip, bot_rows, rows
FROM per_host WHERE bot_rows > 0 ORDER BY bot_rows DESC, ip ASC NULLS LAST LIMIT 10"""

URL_BOT_EXPOSURE_SQL = "WITH " + SLIDING_VERDICTS + """
SELECT url, count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       count(DISTINCT coalesce(ip, chr(0) || 'null')) AS hosts,
       count(DISTINCT coalesce(ip, chr(0) || 'null')) FILTER (WHERE is_bot) AS bot_hosts
FROM labels GROUP BY url"""

HOST_ACTIVITY_SUMMARY_SQL = """
SELECT ip, count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(event_time) AS first_time,
       max(event_time) AS last_time, count(DISTINCT batch_id) AS batches, count(DISTINCT url) AS distinct_urls,
       count(*) FILTER (WHERE event_time IS NULL) AS null_time_rows
FROM click_log GROUP BY ip"""

DUPLICATE_CLICK_GROUPS_SQL = """
SELECT ip, event_time, url, type, count(DISTINCT id) AS distinct_ids, count(*) AS rows
FROM click_log WHERE ip IS NOT NULL AND event_time IS NOT NULL AND url IS NOT NULL AND type IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2"""

TRAFFIC_PER_BUCKET_SQL = "WITH " + TIMED_CLICKS + """,
per_host AS (
  SELECT event_time - (((event_time % 10000) + 10000) % 10000) AS window_start, ip, count(*) AS c
  FROM timed GROUP BY ALL
)
SELECT window_start, sum(c)::BIGINT AS clicks, count(*) AS hosts, max(c) AS top_host_clicks
FROM per_host GROUP BY window_start"""

EVENT_TYPE_MIX_SQL = "WITH " + TIMED_CLICKS + f"""
SELECT {HOUR} AS hour_start, lower(regexp_replace(type, '\\s+', '', 'g')) AS event_type, count(*) AS clicks,
       count(DISTINCT coalesce(ip, chr(0) || 'null')) AS hosts
FROM timed GROUP BY ALL"""

APPROX_DISTINCT_URLS_PER_HOST_SQL = """
SELECT ip, count(*) AS clicks, CAST(count(DISTINCT url) AS DOUBLE) AS approx_urls
FROM click_log WHERE url IS NOT NULL GROUP BY ip"""

APPROX_TOP_HOSTS_SQL = """
SELECT ip, CAST(count(*) AS DOUBLE) AS approx_clicks FROM click_log GROUP BY ip
HAVING count(*) >= 0.01 * (SELECT count(*) FROM click_log)"""
