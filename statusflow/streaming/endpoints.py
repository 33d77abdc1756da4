"""Where a job reads its messages from and where it sends them: files or a broker, by configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from statusflow.sources import from_broker
from statusflow.sources.tables import MAX_FILES_PER_TRIGGER, stream_messages
from statusflow.streaming.runner import write_batch_output

FILES = "parquet"


@dataclass(frozen=True)
class Endpoint:
    """A folder of Parquet files, or a topic of a broker.

    ``format`` is ``parquet`` or the name of a Spark source and sink with a broker's
    columns, such as ``kafka``.  ``options`` go to it as they are (``kafka.bootstrap.servers``,
    ``startingOffsets``, ``maxFilesPerTrigger``, ...).  ``partitions`` is how many the topic has.
    """

    location: str
    format: str = FILES
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The messages as a stream with the message schema."""
        if self.format == FILES:
            return stream_messages(spark, self.location, int(self.options.get("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)))
        records = spark.readStream.format(self.format).option("subscribe", self.location).options(**self.options).load()
        return from_broker(records, self.partitions)

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Send ``messages (seq, key, value, ...)`` so that those with equal keys arrive in the order of ``seq``.

        Files keep every column and replace those of an earlier attempt of the batch; their
        names follow the order, so a busy key may fill several.  A broker gets key and value,
        and keeps order only for what one producer sends, so a key stays in one task, which
        sorts on disk.  An attempt that failed there is sent again from its start.
        """
        if self.format == FILES:
            ordered = messages.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")
            write_batch_output(ordered, self.location, batch_id)
            return
        ordered = messages.repartition("key").sortWithinPartitions("key", "seq").select("key", "value")
        ordered.write.format(self.format).mode("append").option("topic", self.location).options(**self.options).save()
