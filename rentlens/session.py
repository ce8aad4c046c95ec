"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions: the
# listings carry one promoted ad with about a tenth of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A Python worker holds a batch of pages as Arrow data, as strings and as parsed
    # fields at once, so a batch ends after 2 MB of HTML, however long its pages are.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (the de-duplication of captures) kept in RocksDB, off the
    # JVM heap and spilled to local disk, checkpointed with the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "rentlens", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    The web UI stays off unless ``extra`` turns it on; batch jobs need no server.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def prepare(spark: SparkSession) -> None:
    """Settings and a checkpoint folder for a session that was built elsewhere."""
    apply_runtime_conf(spark)
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for streaming progress, stored tables and job outputs.

    ``spark.checkpoint.dir`` names it, so what lies there survives the loss of
    an executor.  Where the setting is missing, a single-machine session gets a
    temporary folder, and a cluster the warehouse, which its machines share.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            root = tempfile.mkdtemp(prefix="rentlens-")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the checkpoint root; ``fresh`` adds a unique run folder."""
    segments = [checkpoint_root(spark), "rentlens", *parts]
    if fresh:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as an object of it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage: later jobs, and retries after a lost executor, read
    the files instead of running the plan again.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables", name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
