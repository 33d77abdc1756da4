"""Dead-letter a message only after it has failed several deliveries.

Spark's keyed state holds, per message id, the deliveries that decide its outcome:
those up to the first success, ``max_attempts`` failures at most.  Later ones change
nothing and are forgotten, so the state stays small however often a broker
redelivers, and a delivery that is read late still counts in its place.

Messages share ``BUCKETS`` state keys by a hash of their ids: Spark calls Python once per
key, which would take longer than the work itself if each message had its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from statusflow.functions.payload import has_marker
from statusflow.operators import routing as R
from statusflow.operators import validation as V
from statusflow.streaming.runner import start, with_keyed_state, write_batch_output

MAX_ATTEMPTS = 2
BUCKETS = 1 << 18
DELIVERED, DEAD_LETTER, RETRY = "delivered", "dead_letter", "retry"

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
_DELIVERY = T.StructType([T.StructField("seq", T.LongType()), T.StructField("failed", T.BooleanType()), T.StructField("payload", T.BinaryType())])
_MESSAGE = T.StructType(
    [T.StructField("message_id", T.StringType()), T.StructField("taken", T.ArrayType(_DELIVERY)), T.StructField("published", T.BooleanType())]
)
_STATE = T.StructType([T.StructField("messages", T.ArrayType(_MESSAGE))])


def deciding(deliveries: dict[int, tuple], max_attempts: int) -> list[tuple]:
    """The deliveries ``(seq, failed, payload)`` that count, in seq order."""
    taken: list[tuple] = []
    for seq in sorted(deliveries):
        taken.append(deliveries[seq])
        if not taken[-1][1] or len(taken) == max_attempts:
            break
    return taken


class CountAttempts(StatefulProcessor):
    """Emits a message's outcome each time a delivery changes it; ``publish`` marks its first dead letter."""

    def __init__(self, max_attempts: int):
        self.max_attempts = max_attempts

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("deliveries", _STATE)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        held = {m[0]: ([tuple(d) for d in m[1]], m[2]) for m in (self.state.get() or ([],))[0]}
        fresh: dict[str, list[tuple]] = {}
        for row in rows:
            taken = fresh[row.message_id] if row.message_id in fresh else held.get(row.message_id, ([], False))[0]
            # at most ``max_attempts`` deliveries are held at a time, however many there are
            fresh[row.message_id] = deciding({d[0]: d for d in [(row.seq, row.failed, row.payload), *taken]}, self.max_attempts)
        changed = False
        for message_id, taken in fresh.items():
            before, published = held.get(message_id, ([], False))
            if taken == before:
                continue
            seq, failed, payload = taken[-1]
            failures = sum(d[1] for d in taken)
            outcome = DELIVERED if not failed else DEAD_LETTER if failures == self.max_attempts else RETRY
            publish = outcome == DEAD_LETTER and not published
            held[message_id], changed = (taken, published or publish), True
            yield Row(message_id=message_id, failures=failures, outcome=outcome, last_seq=seq, payload=payload, publish=publish)
        if changed:
            self.state.update(([(m, taken, published) for m, (taken, published) in held.items()],))

    def close(self) -> None:
        pass


def start_retry_router(
    stream: DataFrame,
    outcomes_dir: str,
    dead_dir: str,
    checkpoint: str,
    max_attempts: int = MAX_ATTEMPTS,
    marker: str = "bad",
    available_now: bool = True,
):
    """Follow every message to its outcome; dead letters go to ``dead_dir`` once each, unchanged, and are logged.

    ``outcomes_dir`` gets a row for each change of a message's outcome; :func:`latest_outcomes` reads
    the last.  A delivery fails if its payload is invalid or holds the marker.
    """
    checked = V.with_validation(stream.select("seq", "message_id", "payload"))
    failed = F.col("reason").isNotNull() | F.coalesce(has_marker("payload", marker), F.lit(False))
    deliveries = checked.select("message_id", "seq", failed.alias("failed"), "payload")
    schema = T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("publish", T.BooleanType())])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_output(batch.drop("publish"), outcomes_dir, batch_id)
            dead = batch.where("publish").select(F.col("last_seq").alias("seq"), "message_id", "payload")
            write_batch_output(dead, dead_dir, batch_id)
            R.log_rows(R.log_lines(dead, "Dead letter: "))
        finally:
            batch.unpersist()

    with with_keyed_state(stream.sparkSession):
        bucketed = deliveries.withColumn("bucket", F.pmod(F.xxhash64("message_id"), F.lit(BUCKETS)))
        outcomes = bucketed.groupBy("bucket").transformWithState(CountAttempts(max_attempts), schema, "Update", "None")
        return start(outcomes.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now, "10 seconds")


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per message id, from all rows written for it and their ``batch_id``."""
    names = OUTCOME_SCHEMA.names[1:]
    last = outcomes.groupBy("message_id").agg(F.max_by(F.struct(*names), "batch_id").alias("last"))
    return last.select("message_id", *[f"last.{n}" for n in names])
