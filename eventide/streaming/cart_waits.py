"""Carts that nothing follows: one waiting cart per user and item in the stream's state.

The clock is arrival time.  A cart record waits until a purchase or a new cart
record of the same user and item arrives, or until the wait has run out; then the
state forgets it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.durations import micros
from eventide.streaming import batches

#: Times are epoch microseconds.
REPORTS = "line_no BIGINT, user_id BIGINT, item_id BIGINT, arrived BIGINT"
WAITING = "line_no BIGINT, arrived BIGINT"
#: Rows may arrive this much out of order, and rows that arrive together are never split by the clock.
DISORDER = "1 minute"


class WaitingCart(StatefulProcessor):
    """Keeps the last cart record of a user and item, and reports it if nothing follows in time."""

    def __init__(self, wait: int):
        self.wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", WAITING)

    def _due(self, arrived: int) -> int:
        """The first millisecond at which the wait is over."""
        return -(-(arrived + self.wait) // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.waiting.get() if self.waiting.exists() else None
        cart = before
        for row in sorted(rows, key=lambda r: (r.arrived, r.line_no)):
            if cart is not None and row.arrived - cart[1] >= self.wait:
                yield Row(line_no=cart[0], user_id=key[0], item_id=key[1], arrived=cart[1])
            cart = (row.line_no, row.arrived) if row.behavior == "cart" else None
        if before is not None:
            self.handle.deleteTimer(self._due(before[1]))
        if cart is None:
            self.waiting.clear()
        else:
            self.waiting.update(cart)
            self.handle.registerTimer(self._due(cart[1]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.waiting.exists():
            line_no, arrived = self.waiting.get()
            self.waiting.clear()
            yield Row(line_no=line_no, user_id=key[0], item_id=key[1], arrived=arrived)

    def close(self) -> None:
        pass


def waiting_carts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The carts still waiting, read from the state that the stream's last micro-batch left."""
    with batches.state_on_disk(spark):
        state = spark.read.format("statestore").option("stateVarName", "waiting").load(checkpoint)
    return state.select("value.line_no", "key.user_id", "key.item_id", "value.arrived")


def abandoned_carts(spark: SparkSession, stream: DataFrame, wait, out_dir: str, checkpoint: str) -> DataFrame:
    """Cart records that no row of the same user and item follows within `wait`, up to the end of the input.

    `stream` has the columns line_no, user_id, item_id, behavior and received_at, and
    brings files in order of arrival.  `arrived` in the result is received_at.  Carts still waiting when the input ends count
    as abandoned in the result, but stay in the state: more input may yet renew or
    end their wait.
    """
    rows = stream.where(F.col("behavior").isin("cart", "buy")).withColumn("arrived", F.unix_micros("received_at"))
    reports = (rows.withWatermark("received_at", DISORDER).groupBy("user_id", "item_id")
               .transformWithState(WaitingCart(micros(wait)), REPORTS, "append", "EventTime"))
    with batches.state_on_disk(spark):
        batches.run_available(reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, number: batches.write_batch(batch, out_dir, number)))
    reported = batches.read_batches(spark, out_dir, reports.schema)
    if not batches.complete_batches(spark, out_dir):
        return reported  # nothing has arrived yet, so there is no state to read
    return reported.unionByName(waiting_carts(spark, checkpoint))
