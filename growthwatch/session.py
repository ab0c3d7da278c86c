"""Spark session settings and the shared working folder of a run."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every growthwatch job relies on: ANSI arithmetic (overflow and
# division by zero fail loudly), a UTC session clock, adaptive execution for
# join strategy, partition coalescing and skew splits, and dynamic partition
# overwrite so a partitioned write replaces only the partitions it produces.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "growthwatch",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` as None and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB of the largest fact table.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, streaming checkpoints and lineage cuts live below it, so
    they survive the loss of any executor. When the setting is missing on a
    local session (tests, a laptop) a fresh folder is made and set; on a
    cluster a missing setting is an error, because a machine-local folder
    would not be shared.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="growthwatch-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Session setting naming the root of all job outputs; by default a
# ``growthwatch`` folder below the shared checkpoint folder.
OUTPUT_ROOT_KEY = "growthwatch.output.root"


def output_root(spark: SparkSession) -> str:
    """Root folder of the jobs' outputs (``growthwatch.output.root`` if set)."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    return root.rstrip("/") if root else f"{shared_dir(spark)}/growthwatch"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the output root for one job's outputs."""
    return "/".join([output_root(spark), *parts])
