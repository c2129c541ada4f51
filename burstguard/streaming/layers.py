"""A keyed table that a stream changes row by row: a base version and layers of changes.

A micro-batch writes only the rows it changed, into the hash buckets of their keys.  The
table as it stands before a micro-batch is the newest row of each key, in the base or in a
later layer.  Every few micro-batches the layers are folded into a new base.

Each layer belongs to one micro-batch (epoch), which overwrites it as a whole, and an epoch
reads only what earlier ones wrote.  So a retried micro-batch finds the same table and
leaves the same layer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_folder(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:012d}"


class LayeredTable:
    """Rows of ``schema`` under ``root``, one per value of the columns ``keys`` (nulls are equal).

    ``initial`` holds the rows before the first micro-batch.  Every ``fold_every`` epochs the
    layers are folded into a new base; ``buckets`` is the number of folders a layer can have.
    Rows are dealt to the buckets by the columns ``by``, which are some or all of the keys.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], initial: DataFrame | None = None, by: list[str] | None = None, fold_every: int = 20, buckets: int = 32):
        self.spark, self.root, self.schema, self.keys = spark, root, schema, keys
        self.by = by or keys
        self.initial, self.fold_every, self.buckets = initial, fold_every, buckets
        self._written: set[tuple[str, int]] = set()  # layers this object wrote: base or changes, and epoch

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.buckets)).cast("int")

    def _layers(self, kind: str, first: int, last: int) -> DataFrame:
        """Rows of the layers of epochs ``first`` to ``last``, with epoch and bucket."""
        placed = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType()), T.StructField("bucket", T.IntegerType())])
        try:
            rows = self.spark.read.schema(placed).parquet(f"{self.root}/{kind}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], placed)
        return rows.where(F.col("epoch").between(first, last))

    def _write(self, rows: DataFrame, kind: str, epoch: int) -> None:
        self._written.add((kind, epoch))
        placed = rows.select(*self.schema.fieldNames(), self._bucket().alias("bucket"))
        placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(epoch_folder(f"{self.root}/{kind}", epoch))

    def _merged(self, base: int, last: int, of: DataFrame | None = None) -> DataFrame:
        """The newest row of each key in the base ``base`` and in the later layers up to ``last``."""
        rows = self._layers("base", base, base).unionByName(self._layers("changes", base + 1, last))
        if of is not None:
            touched = [r[0] for r in of.select(self._bucket()).distinct().collect()]  # at most ``buckets``
            rows = rows.where(F.col("bucket").isin(touched))
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.fieldNames()), "epoch").alias("row"))
        return newest.select("row.*")

    def before(self, epoch: int, of: DataFrame | None = None) -> DataFrame:
        """The table as the epochs before ``epoch`` left it; that epoch must have begun.

        With ``of``, a frame that has the columns ``by``, only the buckets of its rows are read.
        """
        return self._merged(epoch // self.fold_every * self.fold_every - 1, epoch - 1, of)

    def now(self) -> DataFrame:
        """The table as the last epoch left it."""
        last = self._layers("changes", 0, 2**62).agg(F.max("epoch")).first()[0] or 0
        return self._merged(last // self.fold_every * self.fold_every - 1, last)

    def change(self, rows: DataFrame, epoch: int) -> None:
        """Write the rows that ``epoch`` adds or replaces."""
        self._write(rows, "changes", epoch)

    def begin(self, epoch: int) -> None:
        """Write a new base if one is due; to be called at the start of each epoch.

        What the base before it covers is removed, as far as this object wrote it.  The layers
        the new base was made of stay until the next one, since a retried epoch folds them again.
        """
        if epoch % self.fold_every:
            return
        if epoch == 0:
            first = self.spark.createDataFrame([], self.schema) if self.initial is None else self.initial
            self._write(first, "base", -1)
            return
        last = epoch - self.fold_every - 1
        self._write(self._merged(last, epoch - 1), "base", epoch - 1)
        for kind, old in [(kind, e) for kind, e in self._written if e < last or (kind, e) == ("changes", last)]:
            self._written.remove((kind, old))
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(epoch_folder(f"{self.root}/{kind}", old))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
