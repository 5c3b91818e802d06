"""What the corpus operators share: saved intermediates and bounded slices of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bomcost.session import checkpoint_root

# Text handed to one vectorised step; a longer single text is a step of its own.
SLICE_BYTES = 4_000_000


class Workspace:
    """A fresh folder below the cluster's shared checkpoint folder for one operator run.

    A saved table cuts the lineage: when an executor is lost, later steps read
    the files again instead of repeating the steps before them.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back.

        The collection afterwards lets Spark drop the shuffle files of the
        finished step, so that only one step's files take up disk at a time.
        """
        path = f"{self.path}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        schema = df.schema
        del df
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete saved tables of this run that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most`` bytes in each slice."""
    for batch in batches:
        sizes = batch.column(column).nbytes
        step = max(1, int(batch.num_rows * most / max(sizes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
