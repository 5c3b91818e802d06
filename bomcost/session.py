"""Session settings the jobs rely on, and where runs keep their outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI arithmetic (overflow and division by zero
# raise instead of yielding NULL), adaptive execution with skew-join splitting,
# and a fixed session time zone so timestamp_ntz text renders the same
# everywhere.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", app_name: str = "bomcost", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` holds extra Spark settings under their full keys.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    defaults = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs rely on for this session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Runs write their versioned outputs and lineage cuts below it, so every
    executor can read them back after a task or executor is lost, and a later
    session finds what an earlier one published.
    """
    # The setting itself, not Spark's own folder in it: that one has a new name in each session.
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode the machine's own disk is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bomcost-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "(or pass an explicit output folder to the run)"
        )
    return root.rstrip("/")
