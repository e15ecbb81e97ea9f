"""Copy rows between database tables over JDBC.

The read runs the caller's projection with a row limit (pushed to the
database as ``LIMIT`` where the dialect supports it, and applied by Spark
in any case); the write appends every row read to the target table,
creating it with text columns when it does not exist.  Any database error
raises and fails the job.  Connection settings and table names are
arguments, never built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _props(user: str | None, password: str | None, driver: str | None, extra: dict | None) -> dict:
    props = dict(extra or {})
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def read_projection(spark: SparkSession, url: str, table: str, columns: list[str],
                    limit: int | None = None, user: str | None = None, password: str | None = None,
                    driver: str | None = None, extra: dict | None = None) -> DataFrame:
    """``SELECT columns FROM table`` (at most ``limit`` rows, in no order)."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT {', '.join(columns)} FROM {table}")
              .option("pushDownLimit", "true"))
    for k, v in _props(user, password, driver, extra).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.limit(limit) if limit is not None else df


def copy_rows(spark: SparkSession, url: str, source_table: str, target_table: str,
              columns: list[str], limit: int | None = 100, user: str | None = None,
              password: str | None = None, driver: str | None = None,
              target_url: str | None = None, extra: dict | None = None) -> DataFrame:
    """Insert a limited projection of ``source_table`` into ``target_table``; return the rows copied.

    The rows are read once and checkpointed (to ``spark.checkpoint.dir``)
    before the insert, so the rows returned are exactly the rows inserted,
    even though an unordered limit may pick other rows on another read and
    even if an executor is lost in between.
    """
    rows = read_projection(spark, url, source_table, columns, limit, user, password, driver, extra)
    rows = rows.checkpoint(eager=True)
    (rows.write.format("jdbc").mode("append")
         .option("url", target_url or url).option("dbtable", target_table)
         .option("createTableColumnTypes", ", ".join(f"{c} VARCHAR(255)" for c in columns))
         .options(**_props(user, password, driver, extra))
         .save())
    return rows
