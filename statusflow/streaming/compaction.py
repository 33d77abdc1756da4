"""Merge the many small files that a stream leaves in its events table into few.

The stream goes on writing its own folders, one per micro-batch.  A compaction copies what
the stream has committed into larger files and then records, in one step, which micro-batches
they stand for.  Readers take the merged files and the micro-batches after them, so they see the
old files or the new ones.  The stream's own files are left alone, as the stream and earlier readers may use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.operators.ordering import broadcast_if_small
from statusflow.sinks.versioned_table import VersionedTable
from statusflow.streaming.runner import path_exists, read_batch_output

TARGET_SIZE = 128 << 20
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("taxi_status", T.StringType()),
        T.StructField("status_time", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)
SEGMENT_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("run", T.StringType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


def last_commit(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that the stream with this checkpoint has committed, or -1; none up to it is written again."""
    commits = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/*")
    found = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(commits)
    names = [f.getPath().getName() for f in found or ()]
    return max((int(name) for name in names if name.isdigit()), default=-1)


class CompactedEvents:
    """The events that a stream writes to ``events_dir``, with their merged copies in ``merged_dir``.

    The object sees the compaction that was in force when it was made, and its own.
    """

    def __init__(self, spark: SparkSession, events_dir: str, merged_dir: str):
        self.spark, self.events_dir, self.merged_dir = spark, events_dir, merged_dir
        self.table = VersionedTable(spark, f"{merged_dir}/versions")

    def _merged_until(self) -> int:
        progress = self.table.read("progress", PROGRESS_SCHEMA).first()
        return progress.batch_id if progress else -1

    def _merged(self) -> DataFrame:
        """Rows of the merged files in force, with their ``run``.  There is one folder per date."""
        schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("run", T.StringType())])
        data = f"{self.merged_dir}/data"
        folders = [f"{data}/run={s.run}/event_date={s.event_date}" for s in self.table.read("segments", SEGMENT_SCHEMA).collect()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", data).parquet(*folders)

    def _streamed(self) -> DataFrame:
        """Rows of the micro-batches that are not merged yet, with their ``batch_id``."""
        return read_batch_output(self.spark, self.events_dir, EVENT_SCHEMA).where(F.col("batch_id") > self._merged_until())

    def read(self) -> DataFrame:
        """All events."""
        return self._merged().drop("run").unionByName(self._streamed().drop("batch_id"))

    def files(self) -> DataFrame:
        """The data files that readers see: ``event_date, file, bytes, rows, batch_id``; merged ones have no ``batch_id``."""
        rows = self.spark.createDataFrame([], "event_date date, file string, bytes long, batch_id long")
        found = ["event_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
        if self.table.version:
            rows = rows.unionByName(self._merged().select(*found, F.lit(None).cast("long").alias("batch_id")))
        if path_exists(self.spark, self.events_dir):
            rows = rows.unionByName(self._streamed().select(*found, "batch_id"))
        return rows.groupBy("event_date", "file", "bytes", "batch_id").agg(F.count("*").alias("rows"))

    def compact(self, checkpoint: str, target_size: int = TARGET_SIZE) -> DataFrame:
        """Merge what the stream with this ``checkpoint`` has committed into files of about ``target_size`` bytes.

        Only dates with new or too many files are written again.  Returns ``event_date,
        rows, files_before, files_after`` of every date.
        """
        until = max(last_commit(self.spark, checkpoint), self._merged_until())
        files = self.files().checkpoint()
        before = files.groupBy("event_date").agg(F.count("*").alias("files_before"))
        ready = files.where(F.col("batch_id").isNull() | (F.col("batch_id") <= until))
        dates = ready.groupBy("event_date").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.max("batch_id").alias("newest"))
        size = F.col("bytes") / F.lit(target_size)
        crowded = dates.where(F.col("newest").isNotNull() | (F.col("files") > 1 + 2 * size))
        plan = crowded.select("event_date", F.least("files", F.ceil(size)).alias("parts")).checkpoint()
        self._write(plan, until)
        after = self.files().groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count("*").alias("files_after"))
        return after.join(before, "event_date", "left").select(
            "event_date", "rows", F.coalesce("files_before", F.lit(0).cast("long")).alias("files_before"), "files_after"
        )

    def _write(self, plan: DataFrame, until: int) -> None:
        """Write each date of ``plan (event_date, parts)`` as that many files and switch to them.

        Each file has a task of its own, which sorts no more than that file's rows.
        """
        tasks = plan.agg(F.sum("parts")).first()[0]
        if not tasks:
            return
        run = uuid.uuid4().hex
        rows = self._merged().drop("run").unionByName(self._streamed().where(F.col("batch_id") <= until).drop("batch_id"))
        first_task = F.sum("parts").over(Window.orderBy("event_date")) - F.col("parts")
        placed = rows.join(broadcast_if_small(plan.withColumn("first_task", first_task)), "event_date")
        task = (F.col("first_task") + F.pmod(F.xxhash64("seq"), "parts")).cast("int")
        merged = placed.repartitionById(tasks, task).select(*EVENT_SCHEMA.names)
        merged.write.partitionBy("event_date").parquet(f"{self.merged_dir}/data/run={run}")
        kept = self.table.read("segments", SEGMENT_SCHEMA).join(plan, "event_date", "left_anti")
        self.table.commit(
            segments=kept.unionByName(plan.select("event_date", F.lit(run).alias("run"))),
            progress=self.spark.createDataFrame([(until,)], PROGRESS_SCHEMA),
        )
