"""Continuous triage of request samples as the collector drops new files.

Files are read with the fixed ``requests`` schema. Each micro-batch touches
only the days of its own samples:

1. it drops samples sent twice (within the batch, and against samples that
   earlier batches kept for these days) and adds the new ones to a raw table
   partitioned by day and batch;
2. it updates a small table of each session's last sample per day, which gives
   the sample before a session's first one of a day without reading other days;
3. it labels these days anew and replaces them in the label table. A late
   sample can also change the first label of its session's next active day;
   such a day is labelled anew too.

A replayed batch (after a stop) compares only against earlier batches and
overwrites its own raw partitions, so processing the same files again gives
the same table. Structured Streaming's checkpoint records which files were
processed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bomcost.operators import telemetry
from bomcost.sources.schemas import REQUESTS

SAMPLE_KEY = telemetry.SAMPLE_KEY
COUNTERS = ["cpu_time", "logical_reads"]
RAW_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REQUESTS.fields) + ", sample_day date, batch_id bigint"
LAST_SCHEMA = "session_id bigint, last struct<sample_ts: timestamp_ntz, cpu_time: bigint, logical_reads: bigint>, sample_day date"
LABEL_SCHEMA = "sample_ts timestamp_ntz, session_id bigint, label string, head_blocker boolean, sample_day date"


def _days(df: DataFrame, column: str = "sample_day") -> set[dt.date]:
    """The distinct days of ``column``: as many as one micro-batch touches."""
    return {r[0] for r in df.select(column).distinct().collect()} - {None}


class RequestTriageSink:
    """``foreachBatch`` handler keeping raw samples and current labels under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _read(self, spark: SparkSession, table: str, schema: str, days: Collection[dt.date] | None = None) -> DataFrame:
        """A table of the sink, or only the partitions of ``days``; empty if there are none yet."""
        base = f"{self.root}/{table}"
        path = base if days is None else f"{base}/sample_day={{{','.join(map(str, sorted(days)))}}}"
        try:
            return spark.read.schema(schema).option("basePath", base).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def _replace(self, df: DataFrame, table: str, *partitions: str) -> None:
        """Replace the partitions of ``table`` that ``df`` has rows for."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(f"{self.root}/{table}")

    def raw(self, spark: SparkSession, days: Collection[dt.date]) -> DataFrame:
        return self._read(spark, "raw", RAW_SCHEMA, days)

    def labels(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "labels", LABEL_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumns({"sample_day": F.to_date("sample_ts"), "batch_id": F.lit(batch_id).cast("bigint")})
        days = _days(batch)
        if not days:
            return
        earlier = self.raw(spark, days).filter(F.col("batch_id") < batch_id)
        new = telemetry.distinct_samples(batch).join(earlier.select(*SAMPLE_KEY), SAMPLE_KEY, "left_anti")
        self._replace(new, "raw", "sample_day", "batch_id")
        samples = self.raw(spark, days).filter(F.col("batch_id") <= batch_id)
        last = samples.groupBy("session_id", "sample_day").agg(
            F.max_by(F.struct("sample_ts", *COUNTERS), "sample_ts").alias("last")
        )
        self._replace(last, "last_samples", "sample_day")
        arrived = samples.filter(F.col("batch_id") == batch_id).select("session_id", "sample_day").distinct()
        self._label(spark, days | self._next_days(spark, arrived), batch_id)

    def _neighbours(self, spark: SparkSession, sessions: DataFrame) -> DataFrame:
        """Each active day of ``sessions`` with the last sample before it and the next active day."""
        last = self._read(spark, "last_samples", LAST_SCHEMA)
        by_day = Window.partitionBy("session_id").orderBy("sample_day")
        return last.join(sessions.select("session_id").distinct(), "session_id", "left_semi").select(
            "session_id",
            "sample_day",
            F.lag("last").over(by_day).alias("before"),
            F.lead("sample_day").over(by_day).alias("next_day"),
        )

    def _next_days(self, spark: SparkSession, arrived: DataFrame) -> set[dt.date]:
        days = self._neighbours(spark, arrived).join(arrived, ["session_id", "sample_day"], "left_semi")
        return _days(days, "next_day")

    def _label(self, spark: SparkSession, days: set[dt.date], batch_id: int) -> None:
        samples = self.raw(spark, days).filter(F.col("batch_id") <= batch_id)
        before = self._neighbours(spark, samples).filter(F.col("sample_day").isin(*days)).select("session_id", "before.*")
        before = before.filter(F.col("sample_ts").isNotNull() & ~F.to_date("sample_ts").isin(*days))
        # Samples of other days only lend their counters to the next one.
        lent = before.distinct().withColumn("blocking_session_id", F.lit(0).cast("bigint"))
        rows = samples.select(*SAMPLE_KEY, *COUNTERS, "wait_type", "blocking_session_id")
        labelled = telemetry.wait_labels(rows.unionByName(lent, allowMissingColumns=True))
        labelled = labelled.withColumn("sample_day", F.to_date("sample_ts")).filter(F.col("sample_day").isin(*days))
        self._replace(labelled, "labels", "sample_day")


def start_request_triage(
    spark: SparkSession,
    source_dir: str,
    sink_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the triage stream over Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(RequestTriageSink(sink_root)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_labels(spark: SparkSession, sink_root: str) -> DataFrame:
    """The sink's label table: one row per distinct sample."""
    return RequestTriageSink(sink_root).labels(spark).select(*SAMPLE_KEY, "label", "head_blocker")
