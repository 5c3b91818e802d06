"""Versioned Parquet outputs with a publish-last manifest.

Parquet tables cannot be updated in place, so a run writes every output
table to a fresh folder and, only when all of them are written, writes one
manifest row per table naming the folder. Readers take the latest published
folder, so a run that stops half-way leaves the previous versions in force.
Each run attempt writes below its own attempt id, so published files are
never rewritten while someone may be reading them; a rerun of the same
inputs publishes identical content under the same version name.

A run that can be resumed publishes each step as soon as it is written, so a
later attempt at the same version, in any session, goes on from there.

Layout under ``root``::

    <table>/<version>/<attempt>/part-*.parquet
    _manifest/<version>/<id>/part-*.json   tables published together
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bomcost.session import checkpoint_root

MANIFEST = "_manifest"


def fingerprint(*parts: object) -> str:
    """A short stable id for a run's inputs and parameters."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]


def files_id(spark: SparkSession, *paths: str) -> str:
    """Differs whenever a file of the given tables was added, removed or rewritten; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return fingerprint(*files.agg(F.count(F.lit(1)), F.sum(one)).first())


class VersionStore:
    def __init__(self, spark: SparkSession, root: str, attempt: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = attempt or uuid.uuid4().hex[:12]

    @classmethod
    def under_checkpoint(cls, spark: SparkSession, name: str) -> VersionStore:
        """A store in the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/bomcost/{name}")

    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}/{self.attempt}"

    def write(self, table: str, df: DataFrame, version: str) -> DataFrame:
        """Write ``df`` as ``table`` at ``version`` and return it read back (lineage cut)."""
        path = self.path(table, version)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_counted(
        self, table: str, df: DataFrame, version: str, counts: dict[str, str]
    ) -> tuple[DataFrame, dict[str, int]]:
        """As ``write``; also returns how many rows meet each named SQL condition, counted while writing."""
        seen = Observation()
        counted = [F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(name) for name, cond in counts.items()]
        written = self.write(table, df.observe(seen, *counted), version)
        return written, seen.get

    def resumed(self, table: str, version: str, make: Callable[[], DataFrame]) -> DataFrame:
        """``table`` as an earlier attempt at ``version`` published it, or else made and published now."""
        path = self.current_path(table, version)
        if path:
            return self.spark.read.parquet(path)
        made = self.write(table, make(), version)
        self.publish(version, [table])
        return made

    def publish(self, version: str, tables: list[str]) -> None:
        """Make ``tables`` at ``version`` current together by writing their manifest last."""
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        rows = [(t, version, self.path(t, version), now) for t in tables]
        manifest = self.spark.createDataFrame(
            rows, "table_name string, version string, path string, published_at timestamp_ntz"
        )
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{MANIFEST}/{version}/{uuid.uuid4().hex}")

    def manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                "table_name string, version string, path string, published_at timestamp_ntz"
            ).json(f"{self.root}/{MANIFEST}/*/*")
        except AnalysisException:
            return None

    def current_path(self, table: str, version: str | None = None) -> str | None:
        """Path of the latest published ``table``, of any or the given ``version`` (one small row)."""
        m = self.manifest()
        if m is None:
            return None
        row = (
            m.filter((F.col("table_name") == table) & (F.lit(version is None) | (F.col("version") == version)))
            .orderBy(F.col("published_at").desc(), F.col("version").desc())
            .select("path")
            .first()
        )
        return row["path"] if row else None

    def current(self, table: str) -> DataFrame | None:
        path = self.current_path(table)
        return self.spark.read.parquet(path) if path else None


class Scratch:
    """Intermediate tables of one run, in a folder of its own below the session's shared checkpoint folder.

    A saved table cuts the lineage: later steps, also after a lost executor,
    read its files instead of repeating the steps before it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/bomcost/scratch/{name}-{uuid.uuid4().hex}"
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        self.saved += 1
        path = f"{self.root}/{self.saved}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
