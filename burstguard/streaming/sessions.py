"""Sessions of each host's clicks, which a late click can extend or join.

Clicks are first counted in slots as wide as the longest pause of a session, so all clicks
of a slot belong together and a host has few rows, however much it clicks.  Each micro-batch
merges the slots of its clicks with the host's sessions so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from burstguard.operators.sliding import bucket_start, timed_clicks
from burstguard.streaming.layers import LayeredTable
from burstguard.streaming.snapshots import start_batches

PAUSE_MS = 600_000  # longest pause within a session

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("clicks", T.LongType()),  # null where a session has become part of another
    ]
)
URLS_SCHEMA = T.StructType([T.StructField("ip", T.StringType()), T.StructField("slot", T.LongType()), T.StructField("url", T.StringType())])


def merged_sessions(parts: DataFrame, pause: int = PAUSE_MS) -> DataFrame:
    """Sessions made of ``parts`` (SESSIONS_SCHEMA), which may overlap.

    Adds ``replaced``, the starts of the parts that were sessions before (``old``).
    """
    in_order = Window.partitionBy("ip").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") <= reached + pause, 0).otherwise(1)
    numbered = parts.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("ip", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("clicks").alias("clicks"),
        F.collect_list(F.when(F.col("old"), F.col("session_start"))).alias("replaced"),
        F.bool_or(~F.col("old")).alias("touched"),
    ).drop("session")


class SessionTables:
    """The sessions of all hosts and the URLs they clicked, kept across micro-batches."""

    def __init__(self, spark: SparkSession, root: str, pause: int = PAUSE_MS):
        self.pause = pause
        self.sessions = LayeredTable(spark, f"{root}/sessions", SESSIONS_SCHEMA, ["ip", "session_start"], by=["ip"])
        self.urls = LayeredTable(spark, f"{root}/urls", URLS_SCHEMA, ["ip", "slot", "url"], by=["ip"])

    def take(self, batch: DataFrame, epoch: int) -> None:
        """Add the clicks of a micro-batch."""
        self.sessions.begin(epoch)
        self.urls.begin(epoch)
        clicks = timed_clicks(batch).withColumn("slot", bucket_start("event_time", self.pause))
        fresh = clicks.groupBy("ip", "slot").agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("*").alias("clicks")).drop("slot")
        hosts = fresh.select(F.col("ip").alias("host")).distinct()
        known = self.sessions.before(epoch, fresh).where(F.col("clicks").isNotNull()).join(hosts, F.col("ip").eqNullSafe(F.col("host")), "left_semi")
        merged = merged_sessions(fresh.withColumn("old", F.lit(False)).unionByName(known.withColumn("old", F.lit(True))), self.pause).where("touched")
        gone = merged.select("ip", F.explode(F.array_remove("replaced", F.col("session_start"))).alias("session_start"))
        gone = gone.withColumns({"session_end": F.lit(None).cast("long"), "clicks": F.lit(None).cast("long")})
        self.sessions.change(merged.select(*SESSIONS_SCHEMA.fieldNames()).unionByName(gone), epoch)
        self.urls.change(clicks.where(F.col("url").isNotNull()).select("ip", "slot", "url").distinct(), epoch)

    def now(self) -> DataFrame:
        """``ip, session_start, session_end, clicks, urls`` of every session as it stands."""
        sessions = self.sessions.now().where(F.col("clicks").isNotNull())
        slots = F.sequence(bucket_start("session_start", self.pause), bucket_start("session_end", self.pause), F.lit(self.pause).cast("long"))
        urls = self.urls.now().withColumnsRenamed({"ip": "host", "slot": "at"})
        places = sessions.select("ip", "session_start", F.explode(slots).alias("slot"))
        seen = places.join(urls, F.col("ip").eqNullSafe(F.col("host")) & (F.col("slot") == F.col("at")))
        counts = seen.select("ip", "session_start", "url").distinct().groupBy(F.col("ip").alias("host"), F.col("session_start").alias("start")).agg(F.count("*").alias("urls"))
        joined = sessions.join(counts, F.col("ip").eqNullSafe(F.col("host")) & (F.col("session_start") == F.col("start")), "left")
        return joined.select("ip", "session_start", "session_end", "clicks", F.coalesce("urls", F.lit(0)).cast("long").alias("urls"))


def start_session_stream(clicks: DataFrame, tables: SessionTables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``tables`` up to date with a stream of clicks; a retried micro-batch changes nothing."""
    return start_batches(clicks, tables.take, checkpoint, available_now)
