"""Loaders for the raw input tables.

Every table has a declared schema: the loader projects and casts to it,
so a job never depends on what a file happens to infer, and Catalyst still
prunes columns and pushes filters down to the Parquet scan (the casts are
no-ops on matching types and are removed by the optimizer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas, in the declared field order of each raw input.
SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "behavior_log": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("doc_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "category_config": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("config_value", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "user_locations": T.StructType([
        T.StructField("ping_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "student_roster": T.StructType([
        T.StructField("student_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("roster", T.StringType()),
    ]),
    "course_scores": T.StructType([
        T.StructField("score_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("course", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "operation_versions": T.StructType([
        T.StructField("pk_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("org_id", T.StringType()),
        T.StructField("op_code", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("start_dt", T.DateType()),
        T.StructField("end_dt", T.DateType()),
    ]),
}

# The five fields of a behaviour record, in the source file's field order.
BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]
BEHAVIOR_SCHEMA = T.StructType([SCHEMAS["user_behavior"][f] for f in BEHAVIOR_FIELDS])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def stored_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder with a raw table's files and the glob they match: the table is one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), "*"
    return data_dir, f"{name}.parquet"


def stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw table below ``folder`` as a stream, or the files in ``folder`` that match ``glob``."""
    if glob is None:
        folder, glob = stored_files(spark, folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def user_behavior(spark, data_dir):
    return load(spark, data_dir, "user_behavior")


def behavior_log(spark, data_dir):
    return load(spark, data_dir, "behavior_log")


def text_lines(spark, data_dir):
    return load(spark, data_dir, "text_lines")


def category_config(spark, data_dir):
    return load(spark, data_dir, "category_config")


def user_locations(spark, data_dir):
    return load(spark, data_dir, "user_locations")


def student_roster(spark, data_dir):
    return load(spark, data_dir, "student_roster")


def course_scores(spark, data_dir):
    return load(spark, data_dir, "course_scores")


def operation_versions(spark, data_dir):
    return load(spark, data_dir, "operation_versions")
