"""Jobs over versioned records of operations (``operation_versions``)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import custom
from eventide.session import work_dir
from eventide.sources import tables

#: 9999-12-31, the end of periods left open, in days since 1970-01-01.
OPEN_END = 2_932_896
RUNS = "id STRING, first_day INT, last_day INT, pk_id STRING, org_id STRING, op_code STRING, dept STRING"


class ValidVersions(custom.KeyedProcessor):
    """Sweeps the versions of one id in order of their start; the latest that covers a day is valid.

    Versions that later ones have covered lie below them on a stack and come up again
    where those end, so each version is put down and taken up once.
    """

    def process(self, key, row, ctx):
        yield from self._until(key, row.start_day, ctx)
        ctx.state.setdefault("stack", []).append((row.end_day, row.pk_id, row.org_id, row.op_code, row.dept))
        ctx.state["day"] = row.start_day
        ctx.register_timer(OPEN_END + 1)

    def on_timer(self, key, timestamp, ctx):
        yield from self._until(key, OPEN_END + 1, ctx)

    def _until(self, key: tuple, day: int, ctx: custom.KeyedContext) -> Iterator[tuple]:
        """Runs of days before `day` that are not reported yet."""
        stack, at = ctx.state.get("stack", []), ctx.state.get("day")
        while stack and at < day:
            end, *version = stack[-1]
            if end < at:
                stack.pop()
                continue
            last = min(end, day - 1)
            yield (key[0], at, last, *version)
            at = last + 1


def repair_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Periods with one valid version each, and the versions that end before they start.

    For each id and day, the version with the latest start counts, then the one with the
    greatest pk_id.  A missing end means that the period is open.
    """
    end = F.coalesce("end_dt", F.lit("9999-12-31").cast("date"))
    usable = F.coalesce(F.col("start_dt") <= end, F.lit(False))
    days = versions.where(usable).select("id", F.unix_date("start_dt").alias("start_day"), F.unix_date(end).alias("end_day"),
                                         "pk_id", "org_id", "op_code", "dept")
    runs = custom.process_keyed(days, ["id"], "start_day", ValidVersions(), RUNS, order=["pk_id"])
    repaired = runs.select("id", F.date_from_unix_date("first_day").alias("valid_from"),
                           F.date_from_unix_date("last_day").alias("valid_to"), "pk_id", "org_id", "op_code", "dept")
    return repaired, versions.where(~usable)


def operation_history_repair(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write the repaired history and, beside it, a quarantine table; return the history."""
    base = work or work_dir(spark, "operation_history")
    repaired, unusable = repair_versions(tables.operation_versions(spark, data_dir))
    repaired.write.parquet(f"{base}/history")
    unusable.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/history")
