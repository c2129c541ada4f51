"""An archive of labelled clicks by event hour, filled from a detector's micro-batch files.

A detector writes a folder of small files per micro-batch.  The archive takes in a number of
them at a time and keeps an hour's clicks in a few large files.  Late clicks add a small part to
their hour; an hour that has many parts gets them merged into one.

Parts are never changed.  Each run writes its parts to a folder of its own and then a new
catalogue, which names the parts that count and the last micro-batch they hold.  A run that
dies leaves the old catalogue in force, and the next run takes in the same micro-batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstguard.operators.sliding import bucket_start
from burstguard.streaming.layers import epoch_folder

HOUR_MS = 3_600_000
ARCHIVED = "id string, type string, ip string, event_time bigint, url string, batch_id bigint, is_bot boolean"
COLUMNS = [field.split()[0] for field in ARCHIVED.split(", ")]
CATALOGUE = "hour_start bigint, run bigint, through bigint"


class HourArchive:
    """The clicks under ``sink``, a detector's output with a folder per micro-batch, by hour under ``root``.

    Every ``every`` micro-batches those before are taken in.  Once the catalogue counts them, their
    folders are removed, as far as the detector wrote them while this object followed it.  An hour
    with ``most_parts`` parts has them merged when more clicks come.
    """

    def __init__(self, spark: SparkSession, sink: str, root: str, every: int = 20, most_parts: int = 8):
        self.spark, self.sink, self.root = spark, sink, root
        self.every, self.most_parts = every, most_parts
        self._followed: set[int] = set()  # micro-batches whose folders the detector wrote in this run

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _catalogue(self) -> tuple[DataFrame, int, int]:
        """The parts that count, the run that named them and the last micro-batch they hold."""
        runs = self._read(f"{self.root}/catalogue", f"{CATALOGUE}, written bigint")
        newest, through = runs.agg(F.max("written"), F.max("through")).first()
        if newest is None:
            return runs.select("hour_start", "run"), -1, -1
        return runs.where(F.col("written") == newest).select("hour_start", "run"), newest, through

    def _parts(self, parts: DataFrame) -> DataFrame:
        rows = self._read(f"{self.root}/clicks", f"{ARCHIVED}, run bigint, hour_start bigint")
        return rows.join(parts, ["run", "hour_start"], "left_semi")

    def take(self, labels: DataFrame, epoch: int) -> None:
        """Follow the detector: to be called after each micro-batch's labels are written."""
        if epoch and epoch % self.every == 0:
            self.archive(epoch - 1)
        self._followed.add(epoch)

    def archive(self, last: int = 2**62) -> None:
        """Take in the micro-batches up to ``last`` that the archive doesn't hold yet."""
        parts, newest, through = self._catalogue()
        found = self._read(self.sink, f"{ARCHIVED}, epoch bigint").where(F.col("epoch").between(through + 1, last))
        reached = found.agg(F.max("epoch")).first()[0]
        if reached is not None:
            run = newest + 1
            fresh = found.select(*COLUMNS, bucket_start("event_time", HOUR_MS).alias("hour_start"))
            full = parts.groupBy("hour_start").agg(F.count("*").alias("parts")).where(F.col("parts") >= self.most_parts)
            merged = full.join(fresh.select("hour_start").distinct(), "hour_start", "left_semi").select("hour_start")
            old = self._parts(parts.join(merged, "hour_start", "left_semi")).select(*fresh.columns)
            # Ranges of time and id spread a busy hour over several tasks, each writing one large file.
            dealt = fresh.unionByName(old).repartitionByRange("hour_start", "event_time", "id")
            written = f"{self.root}/clicks/run={run}"
            dealt.sortWithinPartitions("hour_start").write.mode("overwrite").partitionBy("hour_start").parquet(written)
            added = self._read(written, f"{ARCHIVED}, hour_start bigint").select("hour_start").distinct()
            counted = parts.join(merged, "hour_start", "left_anti").unionByName(added.withColumn("run", F.lit(run).cast("long")))
            named = counted.withColumn("through", F.lit(reached).cast("long"))
            named.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/catalogue/written={run}")
            through = reached
        for epoch in [e for e in self._followed if e <= min(through, last)]:
            self._followed.remove(epoch)
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(epoch_folder(self.sink, epoch))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def clicks(self) -> DataFrame:
        """Every archived click with ``hour_start``; a filter on it reads only those hours."""
        return self._parts(self._catalogue()[0]).select(*COLUMNS, "hour_start")


def clicks_by_hour(clicks: DataFrame) -> DataFrame:
    """Clicks, those labelled as bots', and arrival batches per hour of an archive."""
    return clicks.groupBy("hour_start").agg(
        F.count("*").alias("clicks"), F.count_if("is_bot").alias("bot_clicks"), F.count_distinct("batch_id").alias("batches")
    )
