"""Predictions of what users will do on the newest day, learned from the days before it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import shopping

#: The model learns from purchases on up to this many of the latest earlier days; what users did before counts in full.
LEARNING_DAYS = 7
FEATURES = [*[f"{b}_rate" for b in shopping.BEHAVIORS], *[f"{b}_latest" for b in shopping.BEHAVIORS], "active_share", "idle_days"]


def user_histories(days: DataFrame, cutoffs: list[int], first: int) -> DataFrame:
    """What each user did before every day of `cutoffs`, and whether they bought something on it.

    `days` has one row per user and day (a number) with a count per behavior.  Users
    without a row before a day aren't listed for it.
    """
    cutoff, before = F.col("cutoff"), F.col("day") < F.col("cutoff")
    each = days.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).where("day <= cutoff")
    sums = each.groupBy("user_id", "cutoff").agg(
        *[F.sum(F.when(before, F.col(b)).otherwise(0)).alias(b) for b in shopping.BEHAVIORS],
        *[F.sum(F.when(F.col("day") == cutoff - 1, F.col(b)).otherwise(0)).alias(f"{b}_last") for b in shopping.BEHAVIORS],
        F.count_if(before).alias("active_days"), F.max(F.when(before, F.col("day"))).alias("last_day"),
        F.coalesce(F.max(F.when(~before, F.col("buy") > 0)), F.lit(False)).alias("bought"))
    span = cutoff - first
    return sums.where("active_days > 0").select(
        "user_id", "cutoff", "bought",
        *[F.log1p(F.col(b) / span).alias(f"{b}_rate") for b in shopping.BEHAVIORS],
        *[F.log1p(f"{b}_last").alias(f"{b}_latest") for b in shopping.BEHAVIORS],
        (F.col("active_days") / span).alias("active_share"), F.log(cutoff - F.col("last_day")).alias("idle_days"))


def purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each known user is to buy something on the newest day, and whether they did.

    A logistic regression learns from earlier days, each seen from the days before it.
    Nothing of the newest day enters a probability.  Without two earlier days, or a
    purchase to learn from, every probability is 0.
    """
    records = shopping.valid_records(spark, data_dir).withColumn("day", F.floor(F.col("ts") / 86_400).cast("int"))
    days = records.groupBy("user_id", "day").agg(*[F.count_if(F.col("unified") == b).alias(b) for b in shopping.BEHAVIORS])
    latest = [r.day for r in days.select("day").distinct().orderBy(F.desc("day")).limit(LEARNING_DAYS + 1).collect()]
    if not latest:
        return spark.createDataFrame([], "user_id BIGINT, probability DOUBLE, bought BOOLEAN")
    first = days.agg(F.min("day")).first()[0]
    histories = user_histories(days, latest, first).checkpoint()  # read for learning and for scoring
    target = histories.where(F.col("cutoff") == latest[0])
    examples = histories.where(F.col("cutoff") < latest[0]).withColumn("label", F.col("bought").cast("double"))
    if examples.where("bought").isEmpty() or examples.where("NOT bought").isEmpty():
        return target.select("user_id", F.lit(0.0).alias("probability"), "bought")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=100, tol=1e-8).fit(vectors.transform(examples))
    scored = model.transform(vectors.transform(target))
    return scored.select("user_id", vector_to_array("probability")[1].alias("probability"), "bought")
