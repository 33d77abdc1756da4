"""Jobs over typed (id, status) rows in 10-second tumbling windows of publish time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.operators import validation as V
from statusflow.operators import windows as W
from statusflow.session import configure
from statusflow.sources import read_messages


def _assigned(spark: SparkSession, table_dir: str) -> DataFrame:
    configure(spark)
    return W.tumbling_window_assign(V.typed_taxi_rows(read_messages(spark, table_dir)))


def tumbling_window_assign(spark: SparkSession, table_dir: str) -> DataFrame:
    return _assigned(spark, table_dir).select("seq", "id", "status", "window_start", "window_end")


def group_by_key_window(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.group_by_key_window(_assigned(spark, table_dir))


def first_per_key_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first-arriving row per taxi and window: what the windowed load writes."""
    return W.first_per_key_window(_assigned(spark, table_dir))


def last_per_key_window(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.last_per_key_window(_assigned(spark, table_dir))


def first_pane_capped(spark: SparkSession, table_dir: str, cap: int = 100) -> DataFrame:
    return W.first_pane_capped(_assigned(spark, table_dir), cap)


def windowed_status_snapshot_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.windowed_status_snapshot_counts(W.first_per_key_window(_assigned(spark, table_dir)))


def land_raw_messages_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per message id: its lowest-seq delivery and the delivery count."""
    configure(spark)
    return land_first_deliveries(read_messages(spark, table_dir))


def land_first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id: its lowest-seq delivery and the delivery count."""
    return merge_deliveries(V.distinct_seq(messages).withColumn("deliveries", F.lit(1).cast("long")))


def merge_deliveries(landed: DataFrame) -> DataFrame:
    """One row per message id from rows that each stand for ``deliveries`` of it."""
    return landed.groupBy("message_id").agg(
        F.min_by(F.struct("seq", "publish_time", "delivery_attempt", "payload"), "seq").alias("first"),
        F.sum("deliveries").alias("deliveries"),
    ).select("message_id", "first.seq", "first.publish_time", "first.delivery_attempt", "first.payload", "deliveries")
