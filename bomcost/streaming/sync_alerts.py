"""Price-sync alerts re-checked after each micro-batch of arriving BOM lines.

Only the distinct expected prices (key, rounded Y2 total) matter for the sync
counts. The stream drops prices that it has seen before, which Structured
Streaming keeps as the query's state, so a micro-batch compares only its new
prices with the price tables. Its counts are kept by batch, and the alert table
is replaced by their sums. The state grows with the number of prices, not of
lines; for very many, let the session keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).

The price tables are those given at the start. After publishing new ones, start
again with a new sink and checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bomcost.operators import checks
from bomcost.sources.schemas import PRI

ALERT_SCHEMA = "target_table string, not_synced_rows bigint"


class SyncAlertSink:
    """``foreachBatch`` handler for new expected prices, keeping counts and alert rows under ``root``."""

    def __init__(self, root: str, asp: DataFrame, aspnum: DataFrame):
        self.root = root.rstrip("/")
        self.tables = {"asp": asp, "aspnum": aspnum}

    def __call__(self, prices: DataFrame, batch_id: int) -> None:
        asp, aspnum = (checks.sync_count_from_prices(prices, table, name) for name, table in self.tables.items())
        counts = f"{self.root}/counts"
        asp.unionByName(aspnum).write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
        kept = prices.sparkSession.read.schema(f"{ALERT_SCHEMA}, batch_id bigint").parquet(counts)
        sums = kept.filter(F.col("batch_id") <= batch_id).groupBy("target_table")
        alerts = checks.sync_alerts(sums.agg(F.sum("not_synced_rows").alias("not_synced_rows")))
        alerts.write.mode("overwrite").parquet(f"{self.root}/alerts")


def start_sync_alerts(
    spark: SparkSession,
    source_dir: str,
    asp: DataFrame,
    aspnum: DataFrame,
    sink_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream over BOM line files arriving in ``source_dir``."""
    reader = spark.readStream.schema(PRI)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        checks.published_prices(reader.parquet(source_dir))
        .writeStream.foreachBatch(SyncAlertSink(sink_root, asp, aspnum))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, sink_root: str) -> DataFrame:
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(f"{sink_root.rstrip('/')}/alerts")
    except AnalysisException:
        return spark.createDataFrame([], ALERT_SCHEMA)
