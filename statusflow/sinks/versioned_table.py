"""Tables that change in one step that readers see whole.

A version is a folder of Parquet tables that never changes once it is complete.
The file ``current`` names the latest one.  A commit writes a new version beside
the others and then replaces that file by a rename, so a job that breaks off
at any point leaves either the old version or the new one.  Old versions stay
for readers that still use them; remove them as your retention rules say.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "current"


class VersionedTable:
    """One or more named tables under ``path`` that are committed together.

    The object sees the version that was current when it was made, and its own
    commits.  If another writer has committed since, :meth:`commit` raises an
    error.  It notices that by reading the pointer just before the rename; keep to one writer at a
    time, as no file system lock covers the moment in between.  ``partition_by`` names the
    columns by whose values a table's rows are kept in folders of their own.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: Mapping[str, Sequence[str]] | None = None):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by or {}
        self.version = self._latest()

    def _hadoop(self):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs

    def _latest(self) -> str | None:
        pointer = self._hadoop().Path(f"{self.path}/{POINTER}")
        files = pointer.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(pointer):
            return None
        stream = files.open(pointer)
        try:
            return stream.readLine()
        finally:
            stream.close()

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` of this version; empty before the first commit."""
        if self.version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{self.version}/{name}")

    def commit(self, **tables: DataFrame) -> None:
        """Replace all tables by the given ones, which may be computed from the current version."""
        version = f"version-{uuid.uuid4().hex}"
        for name, table in tables.items():
            if columns := self.partition_by.get(name):
                # few files per folder, and several tasks for a large one
                table = table.hint("rebalance", *columns)
            table.write.partitionBy(*columns or ()).parquet(f"{self.path}/{version}/{name}")
        self._switch(version)

    def _switch(self, version: str) -> None:
        hadoop, context = self._hadoop(), self.spark.sparkContext
        conf = context._jsc.hadoopConfiguration()
        pointer, draft = (hadoop.Path(f"{self.path}/{name}") for name in (POINTER, f"{POINTER}-{version}"))
        files = pointer.getFileSystem(conf)
        stream = files.create(draft, True)
        try:
            stream.write(bytearray(version + "\n", "ascii"))
        finally:
            stream.close()
        if self._latest() != self.version:
            raise RuntimeError(f"another writer has changed {self.path} since it was read")
        rename = getattr(hadoop, "Options$Rename")
        options = context._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(draft), files.makeQualified(pointer), options)
        self.version = version
