"""Forecast of bans: which hosts not flagged yet will be within the next ten minutes.

After each arrival batch a host is described by what it did up to then: its clicks in this and
the last batches, how dense they were, and its earlier bans.  A logistic regression learns from
the first half of the log how such hosts went on, and scores all of it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstguard.operators.sliding import batch_verdicts, bucket_start, click_histogram, on_host
from burstguard.rule import DEFAULT_RULE, Rule
from burstguard.session import scratch_path
from burstguard.sources.tables import read_click_log

HORIZON = 60  # arrival batches of 10 seconds: ten minutes
LOOK_BACK = [1, 6, 60]  # batches before the present one over which clicks are counted
FEATURES = ["clicks", "densest", *[f"clicks_{n}" for n in LOOK_BACK], *[f"densest_{n}" for n in LOOK_BACK], "past_bans", "age", "lateness"]


def host_progress(clicks: DataFrame, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Per host and arrival batch: its verdict, ``soon_banned``, and FEATURES known at that time.

    Only ``soon_banned`` looks ahead: the host is flagged after a later batch of its own, at
    most HORIZON batch ids on.  The windows over a host hold one row per batch of it.
    """
    histogram = click_histogram(clicks, "batch_id")
    spans = histogram.groupBy("ip", "batch_id", bucket_start("event_time", rule.window_ms).alias("span")).agg(
        F.sum("n").alias("n"), F.max("event_time").alias("latest")
    )
    sums = spans.groupBy("ip", "batch_id").agg(F.sum("n").alias("clicks"), F.max("n").alias("densest"), F.max("latest").alias("latest"))
    verdicts = batch_verdicts(histogram, rule)
    rows = sums.join(verdicts, on_host(sums, verdicts, "batch_id")).select(sums["*"], verdicts["is_bot"], verdicts["last_seen"])
    of_host = Window.partitionBy("ip").orderBy("batch_id")
    flagged = F.col("is_bot").cast("int")
    recent = {f"clicks_{n}": F.sum("clicks").over(of_host.rangeBetween(-n, 0)) for n in LOOK_BACK}
    recent |= {f"densest_{n}": F.max("densest").over(of_host.rangeBetween(-n, 0)) for n in LOOK_BACK}
    return rows.select(
        "ip", "batch_id", "is_bot", "clicks", "densest",
        *[value.alias(name) for name, value in recent.items()],
        F.sum(flagged).over(of_host.rowsBetween(Window.unboundedPreceding, 0)).alias("past_bans"),
        (F.col("batch_id") - F.min("batch_id").over(of_host.rowsBetween(Window.unboundedPreceding, 0))).alias("age"),
        (F.col("last_seen") - F.col("latest")).alias("lateness"),
        F.coalesce(F.max("is_bot").over(of_host.rangeBetween(1, HORIZON)), F.lit(False)).alias("soon_banned"),
    )


def forecast(progress: DataFrame, last_known: float, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Rows of :func:`host_progress` with ``score``, learned from batches up to ``last_known``.

    A row teaches only if its whole horizon lies within those batches.  Where they hold no
    ban to come, or nothing else, the score rises with the densest clicks of the last minute.
    """
    teaching = progress.where(F.col("batch_id") + HORIZON <= last_known)
    plain = F.col("densest_6") / (F.col("densest_6") + rule.min_clicks)
    if teaching.select("soon_banned").distinct().count() < 2:
        return progress.withColumn("score", plain.cast("double"))
    scaled = [F.log1p(F.col(name).cast("double")).alias(f"log_{name}") for name in FEATURES]
    inputs = [f"log_{name}" for name in FEATURES]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]).fit(teaching.select(F.col("soon_banned").cast("double").alias("label"), *scaled))
    scored = model.transform(progress.select("*", *scaled))
    return scored.select(*progress.columns, vector_to_array("probability")[1].alias("score"))


def forecast_bans(spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """How likely each host not flagged after a batch is to be banned in the next ten minutes.

    The second half of the log's batches is held out: nothing is learned from it.
    """
    clicks = read_click_log(spark, folder)
    path = scratch_path(spark, "host-progress")
    progress = host_progress(clicks, rule).where(~F.col("is_bot"))
    progress.write.parquet(path)
    first, last = clicks.agg(F.min("batch_id"), F.max("batch_id")).first()
    middle = 0 if first is None else (first + last) / 2
    scored = forecast(spark.read.schema(progress.schema).parquet(path), middle, rule)
    return scored.select("ip", "batch_id", "soon_banned", (F.col("batch_id") > middle).alias("held_out"), "score")
