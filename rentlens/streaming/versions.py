"""A table that grows batch by batch, each of which appears whole or not at all.

A batch is written to a folder of its own, which nobody reads yet.  Then one small marker
file, named by the number of the batch, lists all folders that make up the table from now
on.  A run that stops before the marker is in place leaves the table as it was; the folder it
left behind is in no list.  Repeating a published batch changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.session import file_system

# So many folders of one tier are merged into one folder of the next tier.
MERGED_FOLDERS = 16


class VersionedTable:
    """The table under ``path``, its folders divided ``by`` some columns.

    ``merge`` may shorten the rows of several batches put together.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, merged_folders: int = MERGED_FOLDERS,
                 by: tuple[str, ...] = ()):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge
        self.merged_folders, self.by = merged_folders, by

    def _hadoop(self, name: str):
        return file_system(self.spark, f"{self.path}/{name}")

    def version(self) -> int | None:
        """The number of the last published batch."""
        files, markers = self._hadoop("published")
        if not files.exists(markers):
            return None
        names = [status.getPath().getName() for status in files.listStatus(markers)]
        return max((int(name) for name in names if name.isdigit()), default=None)

    def folders(self) -> list[str]:
        """The folders that make up the table now."""
        version = self.version()
        if version is None:
            return []
        return json.loads(self.spark.read.text(f"{self.path}/published/{version}", wholetext=True).first()[0])

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """All rows, or those of some folders."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{f}" for f in folders)).select(*self.schema.names)

    def write(self, rows: DataFrame, tier: int = 0) -> str:
        """Write rows to a new folder, which does not belong to the table yet."""
        folder = f"tier{tier}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.by).parquet(f"{self.path}/{folder}")
        return folder

    def publish(self, batch: int, folders: list[str]) -> None:
        """Make ``folders`` the table, in one step."""
        files, marker = self._hadoop(f"published/{batch}")
        _, draft = self._hadoop(f"published/_{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        if not files.rename(draft, marker):
            raise RuntimeError(f"batch {batch} could not be published under {self.path}")

    def _published(self, batch: int) -> bool:
        version = self.version()
        return version is not None and batch <= version

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Let ``rows`` alone be the table, unless this batch has been published already."""
        if not self._published(batch):
            self.publish(batch, [self.write(rows)])

    def append(self, batch: int, rows: DataFrame) -> None:
        """Add the rows of a batch, unless it has been published already."""
        if self._published(batch):
            return
        folders, tier = [*self.folders(), self.write(rows)], 0
        while len(full := [f for f in folders if f.startswith(f"tier{tier}-")]) >= self.merged_folders:
            tier += 1
            folders = [f for f in folders if f not in full] + [self.write(self.merge(self.read(full)), tier)]
        self.publish(batch, folders)
