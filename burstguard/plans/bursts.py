"""Reports on bursts over the whole click history, whenever their clicks arrived.

The detectors decide on arrival and never relabel earlier batches.  These jobs look
back: which clicks belong to a burst after all, when a host was banned on its own
clock, and which networks spread their bursts over many addresses.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstguard.operators.asof import asof_verdicts, bans_at
from burstguard.operators.sliding import bucket_start, burst_membership, click_histogram, sliding_labels, timed_clicks
from burstguard.plans.ingest import strict_clicks
from burstguard.plans.reports import hour_start
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.sources.tables import read_click_log, read_click_messages

DAY_MS = 86_400_000


def with_membership(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Timed clicks with ``in_burst``: whether they lie in any burst of their host."""
    timed = timed_clicks(clicks)
    members = burst_membership(click_histogram(timed), rule).where("in_burst").select(
        F.col("ip").alias("m_ip"), F.col("event_time").alias("m_time"), "in_burst"
    )
    same = F.col("ip").eqNullSafe(F.col("m_ip")) & (F.col("event_time") == F.col("m_time"))
    return timed.join(members, same, "left").select(
        *timed.columns, F.coalesce("in_burst", F.lit(False)).alias("in_burst")
    )


def url_burst_concentration(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per ad URL, how many of its clicks lie in a burst of the host that made them."""
    per_url = with_membership(read_click_log(spark, folder), rule).groupBy("url").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("in_burst").alias("burst_clicks")
    )
    return per_url.withColumn("burst_share", F.col("burst_clicks") / F.col("clicks"))


def billing_corrections(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per ad URL and hour, clicks billed on arrival and those of them to credit as part of a burst."""
    billed = sliding_labels(read_click_log(spark, folder), rule).select("ip", "event_time", "url", "batch_id", "is_bot")
    return (
        with_membership(billed, rule)
        .where(~F.col("is_bot"))
        .groupBy("url", hour_start().alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("billed_clicks"), F.count_if("in_burst").alias("credited_clicks"))
        .where(F.col("credited_clicks") > 0)
    )


def status_runs(rows: DataFrame, *within: str) -> DataFrame:
    """Merge a host's consecutive rows of equal ``is_bot``; ``rows`` has ``ip, start, clicks, is_bot``."""
    in_order = Window.partitionBy("ip", *within).orderBy("start")
    turned = rows.withColumn("turned", F.lag("is_bot").over(in_order) != F.col("is_bot"))
    return (
        turned.withColumn("run", F.count_if("turned").over(in_order))
        .groupBy("ip", *within, "run")
        .agg(F.min("start").alias("start"), F.sum("clicks").alias("clicks"), F.first("is_bot").alias("is_bot"))
        .drop("run")
    )


def host_ban_timeline(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per host, the intervals of event time during which it was banned, with its clicks in them.

    Runs are merged within each day first, so that only a host's few changes of status,
    not all of its clicks, are put in order in one place.
    """
    times = asof_verdicts(read_click_log(spark, folder), rule).select(
        "ip", F.col("event_time").alias("start"), F.col("n").alias("clicks"), "is_bot"
    )
    by_day = status_runs(times.withColumn("day", bucket_start("start", DAY_MS)), "day").drop("day")
    next_start = F.lead("start").over(Window.partitionBy("ip").orderBy("start"))
    return status_runs(by_day).withColumn("ban_end", next_start).where("is_bot").select(
        "ip", F.col("start").alias("ban_start"), "ban_end", "clicks"
    )


def address_and_network(ip: str | None) -> tuple[str | None, str | None]:
    """An address in one spelling and its network: /24 of IPv4, the first 64 bits of IPv6."""
    try:
        address = ipaddress.ip_address((ip or "").strip())
    except ValueError:
        return None, None
    if address.version == 4:
        return str(address), f"{str(address).rpartition('.')[0]}.0/24"
    return (None, None) if address.scope_id else (str(address), f"{int(address) >> 64:016x}")


ADDRESS = T.StructType([T.StructField("host", T.StringType()), T.StructField("network", T.StringType())])


def with_address(histogram: DataFrame) -> DataFrame:
    """``histogram`` with ``host`` and ``network`` of each ip; rows whose ip is no address are dropped."""

    @F.pandas_udf(ADDRESS)
    def read_address(ips: pd.Series) -> pd.DataFrame:
        known = {ip: address_and_network(ip) for ip in ips.dropna().unique()}
        return pd.DataFrame([known.get(ip, (None, None)) for ip in ips], columns=["host", "network"])

    read = F.filter(F.array("address"), lambda a: a["network"].isNotNull())
    return histogram.withColumn("address", read_address("ip")).select("event_time", "n", F.inline(read))


def network_burst_report(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per network, clicks in bursts of the whole network against those in bursts of single hosts."""
    clicks = with_address(click_histogram(read_click_log(spark, folder)))

    def in_bursts(group: F.Column, name: str) -> DataFrame:
        histogram = clicks.groupBy(group.alias("ip"), "event_time").agg(F.sum("n").alias("n"))
        burst_clicks = F.sum(F.when(F.col("in_burst"), F.col("n")).otherwise(0))
        return burst_membership(histogram, rule).groupBy("ip").agg(F.sum("n").alias("clicks"), burst_clicks.alias(name))

    of_hosts = (
        in_bursts(F.struct("network", "host"), "host_burst_clicks")
        .groupBy(F.col("ip.network").alias("network"))
        .agg(
            F.count(F.lit(1)).alias("hosts"),
            F.sum("clicks").alias("clicks"),
            F.sum("host_burst_clicks").alias("host_burst_clicks"),
        )
    )
    of_networks = in_bursts(F.col("network"), "burst_clicks").select(F.col("ip").alias("network"), "burst_clicks")
    return of_hosts.join(of_networks, "network").select(
        "network", "hosts", "clicks", "burst_clicks", "host_burst_clicks",
        (F.col("burst_clicks") - F.col("host_burst_clicks")).alias("spread_clicks"),
    )


def blocked_messages(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Valid messages of the log whose host the decoded clicks show banned at their event time.

    This is what a filter in front of the log would have kept out.
    """
    messages = strict_clicks(read_click_messages(spark, folder)).select("topic", "kafka_partition", "kafka_offset", "ip", "event_time")
    clicks = read_click_log(spark, folder).where(F.col("ip").isNotNull())
    bans = bans_at(clicks, messages.select("ip", F.col("event_time").alias("at")), rule)
    return messages.join(bans.withColumnRenamed("at", "event_time"), ["ip", "event_time"]).select(*messages.columns, "detection_time")
