"""What banned hosts go on clicking: new bans joined with the clicks of the minutes after them.

Bans and clicks both come from the label stream.  A ban waits for its host's clicks, however
late they arrive, in a layered table; it is small, as only changes of a verdict enter it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstguard.operators.sliding import bucket_start
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.streaming.layers import LayeredTable, epoch_folder

BANS_SCHEMA = T.StructType([T.StructField("ip", T.StringType()), T.StructField("ban_batch", T.LongType()), T.StructField("detection_time", T.LongType())])
CLICK_COLUMNS = ["id", "event_time", "url", "batch_id"]


def clicks_after(bans: DataFrame, clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Each ban with its host's clicks of later batches in the retention period after its detection.

    The period touches two buckets of its own width at most, so the join compares a ban only
    with the clicks of those.
    """
    r = rule.retention_ms
    first = bucket_start("detection_time", r)
    open_bans = bans.withColumn("bucket", F.explode(F.array(first, first + r))).withColumnsRenamed({"ip": "host", "bucket": "ban_bucket"})
    dealt = clicks.select("ip", *CLICK_COLUMNS, bucket_start("event_time", r).alias("bucket"))
    same = F.col("ip").eqNullSafe(F.col("host")) & (F.col("bucket") == F.col("ban_bucket"))
    later = (F.col("batch_id") > F.col("ban_batch")) & (F.col("event_time") > F.col("detection_time")) & (F.col("event_time") <= F.col("detection_time") + r)
    return dealt.join(open_bans, same & later).select("ip", "ban_batch", "detection_time", *CLICK_COLUMNS)


class BanFollower:
    """A further step of the label stream that finds the clicks after each ban.

    ``take`` is made to be passed to ``start_label_stream`` as ``then``.
    """

    def __init__(self, spark: SparkSession, root: str, rule: Rule = DEFAULT_RULE):
        self.spark, self.rule, self._found = spark, rule, f"{root}/clicks"
        self.bans = LayeredTable(spark, f"{root}/bans", BANS_SCHEMA, ["ip", "ban_batch"], by=["ip"])

    def take(self, labels: DataFrame, epoch: int) -> None:
        self.bans.begin(epoch)
        new = labels.where("changed and is_bot").select("ip", F.col("batch_id").alias("ban_batch"), "detection_time").distinct()
        known = self.bans.before(epoch, labels).unionByName(new)
        clicks_after(known, labels, self.rule).write.mode("overwrite").parquet(epoch_folder(self._found, epoch))
        self.bans.change(new, epoch)

    def found(self) -> DataFrame:
        """A row per ban and click; a ban without clicks has one row without click."""
        clicks = self.spark.read.parquet(self._found).select("ip", "ban_batch", *CLICK_COLUMNS).withColumnsRenamed({"ip": "host", "ban_batch": "after"})
        bans = self.bans.now()
        same = bans["ip"].eqNullSafe(clicks["host"]) & (bans["ban_batch"] == clicks["after"])
        return bans.join(clicks, same, "left").select("ip", "ban_batch", "detection_time", *CLICK_COLUMNS)
