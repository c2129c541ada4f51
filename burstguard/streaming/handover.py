"""Handing a running service over from the sliding detector to the state-table detector.

The sliding detector is stopped at its committed offsets.  What it knows of each host is
written in the form of the shared state table, and the state-table detector starts from that
table and those offsets.  No host's history is lost, and no click is labelled by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.functions.state_json import encode_state
from burstguard.plans.state_table import merged_states, write_snapshot
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.sources.tables import HOST_STATES_SCHEMA
from burstguard.streaming.sliding import host_table


def as_state_table(hosts: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """``ip, state_json`` of the hosts in a sliding detector's state (HOSTS_SCHEMA).

    The entries hold the clicks the detector kept and its verdict with the time of detection.
    """
    repeated = F.zip_with("times", "counts", lambda time, n: F.array_repeat(time, n.cast("int")))
    clicks = hosts.select("ip", F.explode(F.flatten(repeated)).alias("event_time"))
    nothing = hosts.sparkSession.createDataFrame([], HOST_STATES_SCHEMA)
    return merged_states(clicks, nothing, rule).select("ip", encode_state().alias("state_json"))


def hand_over(stopped: DataFrame, path: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Write the state of a stopped sliding detector as a state table to ``path`` and read it back.

    ``stopped`` is the detector's host table, see :func:`stopped_hosts`.
    """
    return write_snapshot(as_state_table(stopped, rule), path)


def stopped_hosts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The hosts that the sliding detector using ``checkpoint`` knew when it stopped."""
    return host_table(spark, checkpoint).now()
