"""A per-key running average kept in streaming state.

Each micro-batch brings new rows; ``applyInPandasWithState`` hands every
key its new rows together with the key's ``(sum, count)`` state, and the
rows are emitted with the average so far.  State lives in the query's
checkpoint and outputs are written per micro-batch with overwrite, so a
query stopped after any batch and started again from the same checkpoint
neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.streaming import batches


def _trunc_div(total: int, count: int) -> int:
    """Integer division truncated toward zero (exact for any integer size)."""
    q = abs(total) // count
    return q if total >= 0 else -q


def running_average(stream: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Rows ``(order, key, n, avg_<value>)``: count and truncated average so far.

    Rows of a key are taken in ``order`` within each micro-batch; across
    micro-batches the input must arrive in that order (for a file source,
    files in order).  A key's rows of one micro-batch are held together,
    bounded by the trigger size.
    """
    out_schema = T.StructType([
        stream.schema[order], stream.schema[key],
        T.StructField("n", T.LongType()), T.StructField(f"avg_{value}", T.LongType())])

    def step(k, pdfs, state):
        import pandas as pd
        total, count = state.get if state.exists else (0, 0)
        chunks = [p for p in pdfs if len(p)]
        if not chunks:
            return
        pdf = pd.concat(chunks, ignore_index=True).sort_values(order, kind="stable")
        orders, ns, avgs = [], [], []
        for o, v in zip(pdf[order].tolist(), pdf[value].tolist()):
            total += int(v)
            count += 1
            orders.append(o)
            ns.append(count)
            avgs.append(_trunc_div(total, count))
        state.update((total, count))
        yield pd.DataFrame({order: orders, key: [k[0]] * len(orders), "n": ns, f"avg_{value}": avgs})

    from pyspark.sql.streaming.state import GroupStateTimeout
    return (stream.select(key, order, value).where(F.col(value).isNotNull())
                  .groupBy(key)
                  .applyInPandasWithState(step, out_schema, "total LONG, count LONG", "append",
                                          GroupStateTimeout.NoTimeout))


def run(spark: SparkSession, stream: DataFrame, key: str, order: str, value: str,
        out_dir: str, checkpoint: str) -> DataFrame:
    """Process all available input, resuming from ``checkpoint``; return every row written."""
    result = running_average(stream, key, order, value)
    batches.run_available(result.writeStream
                          .foreachBatch(lambda df, batch_id: batches.write_batch(df, out_dir, batch_id))
                          .option("checkpointLocation", checkpoint))
    return batches.read_batches(spark, out_dir, result.schema)
