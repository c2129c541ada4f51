"""Tables that a job writes for its own use and deletes when it is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstguard.session import scratch_path


class Scratch:
    """Writes intermediate tables to the shared scratch folder; leaving the block deletes them.

    ::

        with Scratch(spark) as scratch:
            pairs = scratch.keep(pairs, "pairs")
            ...

    A kept table ends its lineage: what follows reads files that outlive any executor.
    Results that are still to be read after the block have to be written elsewhere first.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        while self._made:
            self._delete(self._made.pop())

    def path(self, name: str) -> str:
        """A fresh path that is deleted with the rest."""
        self._made.append(scratch_path(self.spark, name))
        return self._made[-1]

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written and read back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a kept table early."""
        files = df.inputFiles()
        for path in [p for p in self._made if files and p.rsplit("/", 1)[-1] in files[0]]:
            self._made.remove(path)
            self._delete(path)

    def _delete(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
