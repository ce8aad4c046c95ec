"""Shared pieces of the streaming jobs: sources and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.session import prepare

# New files that one micro-batch takes, in bytes.  Every batch has a fixed cost, whatever it
# holds: each state partition is opened, saved and reported on.  So small files share a batch.
BATCH_BYTES = 1 << 30


def stream_of(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet file stream over ``folder`` with a fixed schema.

    ``glob`` picks the files of one table when several share the folder.
    Each micro-batch takes new files of at most ``batch_bytes`` together, or a single larger one.
    """
    prepare(spark)
    reader = (spark.readStream.schema(schema)
              .option("maxBytesPerTrigger", batch_bytes))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def run_until_caught_up(writer, checkpoint: str, name: str | None = None) -> None:
    """Run a stream over everything available now, then stop.

    Progress is kept in ``checkpoint``: starting again with the same folder
    resumes after the last committed batch.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True))
    if name:
        query = query.queryName(name)
    handle = query.start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()
