"""Micro-batches of made-up request samples: late and repeated ones, and which days are read."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path
from bomcost.sources.schemas import REQUESTS
from bomcost.streaming.request_samples import SAMPLE_KEY, RequestTriageSink


def samples(spark, rows):
    """``rows``: (day of July, minute, session, blocker, CPU time and reads)."""
    made = []
    for day, minute, session, blocker, used in rows:
        row = dict.fromkeys(REQUESTS.names)
        row |= {
            "sample_ts": dt.datetime(2026, 7, day, 23, minute),
            "session_id": session,
            "blocking_session_id": blocker,
            "cpu_time": used,
            "logical_reads": used,
        }
        made.append(tuple(row.values()))
    return spark.createDataFrame(made, REQUESTS)


def labels(df):
    return sorted(map(tuple, df.select(*SAMPLE_KEY, "label", "head_blocker").collect()))


def test_a_batch_reads_only_the_samples_of_its_days(spark, scratch):
    sink = RequestTriageSink(scratch)
    sink(samples(spark, [(1, 1, 1, 0, 5)]), 0)
    for file in Path(scratch).glob("raw/sample_day=2026-07-01/*/*.parquet"):
        file.write_text("unreadable")
        file.with_name(f".{file.name}.crc").unlink()
    sink(samples(spark, [(2, 1, 1, 0, 6)]), 1)
    assert [r[2] for r in labels(sink.labels(spark))] == ["other", "busy"]
