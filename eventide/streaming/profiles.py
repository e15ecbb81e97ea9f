"""A profile per user, kept current from live behaviour records and location pings.

Everything in a profile adds up from parts: counts are summed, the latest time and
the latest ping are extremes.  A micro-batch therefore writes its own parts, and new
profiles of just the users it touches.  Parts and profiles lie in one folder per
micro-batch, which Spark replaces if it repeats one, so nothing is lost or counted
twice, and the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.streaming import batches

COUNTS = {"views": "pv", "carts": "cart", "favs": "fav", "purchases": "buy"}
# Of the latest ping the time, id and arrival are stored as complements, so the least
# value is the latest ping, and of pings equal in these the first city.
PARTS = ("user_id BIGINT, category_id INT, views BIGINT, carts BIGINT, favs BIGINT, purchases BIGINT, last_active TIMESTAMP, "
         "ping STRUCT<at: BIGINT, id: BIGINT, arrived: BIGINT, city: STRING>")
PROFILES = ("user_id BIGINT, views BIGINT, carts BIGINT, favs BIGINT, purchases BIGINT, top_category_id INT, "
            "last_active TIMESTAMP, last_city STRING")
#: Parts are added up into one table each time this many micro-batches have passed.
SUMMED_EVERY = 16


def _changes(records: DataFrame, pings: DataFrame) -> DataFrame:
    """Both inputs as parts of one row each."""
    seen = records.select("user_id", "category_id", *[
        F.when(F.col("behavior") == b, 1).otherwise(0).cast("bigint").alias(name) for name, b in COUNTS.items()],
        F.col("received_at").alias("last_active"))
    ping = F.struct(F.bitwise_not("ts_ms").alias("at"), F.bitwise_not("ping_id").alias("id"),
                    F.bitwise_not(F.unix_micros("received_at")).alias("arrived"), "city")
    placed = pings.select("user_id", F.col("received_at").alias("last_active"), F.when(F.col("city").isNotNull(), ping).alias("ping"))
    return seen.unionByName(placed, allowMissingColumns=True)


def _add_up(parts: DataFrame) -> DataFrame:
    """One part per user and category; pings have no category."""
    return parts.groupBy("user_id", "category_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS],
        F.max("last_active").alias("last_active"), F.min("ping").alias("ping"))


def _profiles(parts: DataFrame) -> DataFrame:
    """One row per user from parts that are added up."""
    # The most viewed category; the complement puts the smaller one first among equals.
    viewed = F.when((F.col("views") > 0) & F.col("category_id").isNotNull(), F.struct("views", F.bitwise_not("category_id").alias("other")))
    return parts.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in COUNTS], F.bitwise_not(F.max(viewed)["other"]).alias("top_category_id"),
        F.max("last_active").alias("last_active"), F.min("ping")["city"].alias("last_city"))


def _parts_until(spark: SparkSession, work: str, number: int) -> DataFrame:
    """The parts of all micro-batches up to `number`: the last table of sums and what came after it."""
    base = number - number % SUMMED_EVERY
    folders = [f"{work}/parts/batch={n}" for n in range(base, number + 1)] + ([f"{work}/sums/batch={base}"] if base else [])
    return spark.read.schema(PARTS).parquet(*folders)


def keep_profiles(spark: SparkSession, records: DataFrame, pings: DataFrame, work: str) -> DataFrame:
    """Follow both streams until they are drained and return the profiles, one row per user.

    A later run with the same `work` folder goes on where this one stopped.
    """

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        if number and number % SUMMED_EVERY == 0:
            batches.write_batch(_add_up(_parts_until(session, work, number - 1)), f"{work}/sums", number)
        batches.write_batch(_add_up(batch), f"{work}/parts", number)
        touched = session.read.schema(PARTS).parquet(f"{work}/parts/batch={number}").select("user_id").distinct()
        known = _parts_until(session, work, number).join(touched, "user_id", "left_semi")
        batches.write_batch(_profiles(_add_up(known)), f"{work}/profiles", number)

    batches.run_available(_changes(records, pings).writeStream.foreachBatch(update).option("checkpointLocation", f"{work}/checkpoint"))
    return current_profiles(spark, work)


def current_profiles(spark: SparkSession, work: str) -> DataFrame:
    """The profile table as it stands, also while the streams run: each user's newest row."""
    schema = T.StructType.fromDDL(PROFILES)
    written = batches.read_batches(spark, f"{work}/profiles", schema, keep_batch=True)
    newest = F.max_by(F.struct(*schema.names), F.col("batch").cast("bigint"))
    return written.groupBy(F.col("user_id").alias("user")).agg(newest.alias("profile")).select("profile.*")
