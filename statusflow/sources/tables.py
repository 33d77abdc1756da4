"""Readers for the subscription and the saved tables, always with explicit schemas.

A subscription is stored as Parquet: one row per delivered message with the
broker's id, its arrival position ``seq``, the publish time, the delivery
attempt and the raw payload bytes.  Nothing is inferred: every reader passes a
schema, so a stream can start before any file exists and a malformed file
cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_FILES_PER_TRIGGER = 1_000

# The envelope every job starts from.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

TAXI_STATE_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_time", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

TAXI_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def table_path(table_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<table_dir>/<name>.parquet``."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def balanced(df: DataFrame) -> DataFrame:
    """Spread rows over at least as many partitions as the cluster has cores.

    Parquet splits at row-group boundaries, so a file written as one large
    row group scans in a single task, and the CPU-heavy payload parsing after
    it would too.  Inputs that already scan as enough partitions (many files or
    row groups) are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_messages(spark: SparkSession, table_dir: str, name: str = "status_messages") -> DataFrame:
    """The subscription as delivered: one row per delivery, repeats included."""
    return balanced(_read(spark, table_path(table_dir, name), MESSAGE_SCHEMA))


def read_dead_letters(spark: SparkSession, table_dir: str, name: str = "dead_letters") -> DataFrame:
    """The dead-letter topic: original payload bytes under their own message ids."""
    return balanced(_read(spark, table_path(table_dir, name), DEAD_LETTER_SCHEMA))


def read_taxi_state(spark: SparkSession, table_dir: str, name: str = "taxi_state") -> DataFrame:
    """Saved per-taxi state from an earlier run."""
    return _read(spark, table_path(table_dir, name), TAXI_STATE_SCHEMA)


def read_taxi_logs(spark: SparkSession, table_dir: str, name: str = "taxi_logs") -> DataFrame:
    """Rows already loaded into the SQL target table."""
    return _read(spark, table_path(table_dir, name), TAXI_LOGS_SCHEMA)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder of files, or one file).

    Starts from the earliest file, or from the offsets recorded in the
    checkpoint of the query that consumes it.  A single file is read by
    watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def from_broker(records: DataFrame, partitions: int = 1) -> DataFrame:
    """Records of a broker source (``partition, offset, timestamp, value``, as
    Spark's Kafka source names them) in the message schema.

    ``seq`` numbers the offsets of a topic of ``partitions`` partitions in turn,
    so it is unique and rises with arrival in each partition.
    """
    return records.select(
        F.concat_ws("-", "partition", "offset").alias("message_id"),
        (F.col("offset") * partitions + F.col("partition")).cast("long").alias("seq"),
        F.col("timestamp").alias("publish_time"),
        F.lit(None).cast("int").alias("delivery_attempt"),
        F.col("value").alias("payload"),
    )


def to_broker(messages: DataFrame) -> DataFrame:
    """Messages as a broker sink takes them: ``key`` (the message id) and the unchanged payload as ``value``."""
    return messages.select(F.col("message_id").cast("binary").alias("key"), F.col("payload").alias("value"))


def read_message_stream(
    spark: SparkSession,
    table_dir: str,
    name: str = "status_messages",
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """The subscription as a stream with the message schema.

    A micro-batch takes ``max_files_per_trigger`` files at most, and their
    splits are parsed where they are read.  Only a table with fewer splits than
    the cluster has cores (one large row group, say) is spread out first.  With
    a broker, give ``spark.readStream.format("kafka")`` to :func:`from_broker`.
    """
    return stream_messages(spark, table_path(table_dir, name), max_files_per_trigger)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The messages stored at ``path`` as a stream, see :func:`read_message_stream`."""
    stream = read_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)
    cores = spark.sparkContext.defaultParallelism
    few = _read(spark, path, MESSAGE_SCHEMA).rdd.getNumPartitions() < cores
    return stream.repartition(cores) if few else stream
