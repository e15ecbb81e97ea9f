"""Whiten embeddings by the covariance of their distinct vectors.

Equal vectors are grouped first.  The covariance is fitted on each distinct
vector once, weighted by the number of its rows or by one; each distinct vector
is whitened once; and the result is joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.hot_keys import join_groups
from eventide.session import work_dir

#: Embeddings are read as whole multiples of one part in this many.
STEPS = 256
COMPONENTS = 4


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """The lists of an Arrow column, all of one length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Sum of the weights and, exactly, the weighted sum of the vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, sums = 0, None
        for batch in batches:
            if batch.num_rows:
                w = batch.column("weight").to_numpy()
                part = w @ _matrix(batch.column("x"), "int64")
                weight, sums = weight + int(w.sum()), part if sums is None else sums + part
        if sums is not None:
            yield pa.RecordBatch.from_pydict({"weight": pa.array([weight]), "sums": pa.array([sums])})

    parts = vectors.select("x", "weight").mapInArrow(add, "weight BIGINT, sums ARRAY<BIGINT>").persist()
    weight = parts.agg(F.sum("weight")).first()[0] or 0
    sums = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    parts.unpersist()
    return weight, np.array([r.s for r in sums], dtype=np.int64)


def _covariance(vectors: DataFrame, column: str, mean: np.ndarray, weight: float) -> np.ndarray:
    """Weighted covariance: each task multiplies its centred vectors, and the products are added up.

    Tasks send one number per pair of dimensions, as many as the result has.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(column), "float64") - mean
            product += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(product.size)), "part": pa.array(product.ravel())})

    parts = vectors.select(column, "weight").mapInArrow(multiply, "cell BIGINT, part DOUBLE")
    cells = parts.groupBy("cell").agg(F.sum("part").alias("value")).orderBy("cell").toPandas()
    return cells["value"].to_numpy().reshape(len(mean), len(mean)) / weight


def whiten(rows: DataFrame, components: int = COMPONENTS, by_count: bool = False, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Rows with the first `components` principal components of their vectors, each scaled to variance one.

    A vector's entries c become whole numbers floor(256 * c), called x.  The mean and
    covariance are those of the distinct x, each counted once, or as often as it
    occurs (`by_count`).  One row per input row and component, with n (sum of the
    weights), deviation (squared distance of n * x from the sum of the fitted
    vectors; null if no BIGINT holds it), whitened, explained (the component's share
    of the variance) and identity_error (the largest difference between the whitened
    vectors' covariance and the identity matrix).

    Rows whose vector is null or holds a null, NaN or infinite entry are left out, and so
    are those whose vector's length is not the commonest.  Components without variance
    have no rows; an empty table, or one with a single distinct vector, gives none.
    The driver holds one matrix of dimensions by dimensions.
    """
    spark = rows.sparkSession
    entries = F.col(f"`{vector}`").cast("array<double>")
    # Null entries make the condition null, and a row is kept only where it is true.
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    usable = rows.select(F.col(f"`{key}`").alias("id"), entries.alias("c")).where(F.col("c").isNotNull() & finite)
    usable = usable.select("id", F.transform("c", lambda c: F.floor(c * STEPS).cast("bigint")).alias("x"))

    folder = work_dir(spark, "whitening")
    usable.groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    commonest = lengths.orderBy(F.desc("rows"), "length").first()
    dimensions = commonest.length if commonest else 0
    fitted = distinct.where(F.size("x") == dimensions).withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("bigint"))
    schema = "id {}, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    schema = schema.format(usable.schema["id"].dataType.simpleString())
    nothing = spark.createDataFrame([], schema).withColumnRenamed("id", key)
    if not dimensions:
        return nothing

    n, sums = _totals(fitted)
    covariance = _covariance(fitted, "x", sums / n, n)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    used = int((values[:components] > values[0] * dimensions * np.finfo(float).eps).sum())
    if not used:
        return nothing
    project = directions[:, :used] / np.sqrt(values[:used])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), "int64")
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            whitened = (x - sums / n) @ project
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("weight"), deviation, pa.array(list(whitened))],
                names=["x", "copies", "weight", "deviation", "whitened"])

    made = fitted.mapInArrow(apply, "x ARRAY<BIGINT>, copies BIGINT, weight BIGINT, deviation BIGINT, whitened ARRAY<DOUBLE>")
    made.write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    mean = np.array(whitened.agg(*[F.sum(F.col("whitened")[i] * F.col("weight")) / n for i in range(used)]).first())
    error = float(np.abs(_covariance(whitened, "whitened", mean, n) - np.eye(used)).max())

    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values[:used]])
    joined = join_groups(usable, whitened.drop("weight"), "x", "copies", F.col("id"))
    return joined.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten the whole table `embeddings`, fitted on each distinct vector once."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
