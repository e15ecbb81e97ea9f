"""Windowed top-N rankings and their text reports.

``top_n`` filters ``row_number() <= n`` over a per-group ordering.  Spark
plans that as a ``WindowGroupLimit``: each task keeps only its local top
``n`` per group before the shuffle, so the exchange carries at most ``n``
rows per group and task however many candidates a window has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.durations import micros
from eventide.operators.windows import window_start_micros


def top_n(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols``, numbered from 1.

    ``order_cols`` must make the order total (end with a unique tie breaker)
    so that the result does not depend on partitioning.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def pane_counts(df: DataFrame, key: str, time_us: Column, slide) -> DataFrame:
    """Row counts per key and slide-long pane: ``(key, __pane, __c)``."""
    slide_us = micros(slide)
    return (df.select(F.col(key), window_start_micros(time_us, slide_us).alias("__pane"))
              .groupBy(key, "__pane").agg(F.count(F.lit(1)).alias("__c")))


def windows_from_panes(panes: DataFrame, key: str, size, slide, count_col: str = "n") -> DataFrame:
    """Sum pane counts ``(key, __pane, __c)`` into sliding windows.

    A pane starting at ``p`` lies in the ``size/slide`` windows ending at
    ``p + slide, ..., p + size``.  Output: ``(window_end, key, count)``.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("pane counting needs the slide to divide the size")
    per_window = size_us // slide_us
    ends = panes.select(
        key, "__c", "__pane",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(per_window).cast("bigint"))).alias("__i"))
    return (ends.groupBy((F.col("__pane") + F.col("__i") * F.lit(slide_us)).alias("__end_us"), key)
                .agg(F.sum("__c").alias(count_col))
                .select(F.timestamp_micros("__end_us").alias("window_end"), "__end_us", key, count_col))


def sliding_counts_by_pane(df: DataFrame, key: str, time_us: Column, size, slide,
                           count_col: str = "n") -> DataFrame:
    """Row counts per key and sliding window, as ``(window_end, key, count)``.

    Rows are first counted per key and slide-long pane (each row falls in
    exactly one pane), then every pane count is added to the ``size/slide``
    windows that cover the pane.  The fan-out happens after the first
    aggregation, on one row per key and pane instead of one per input row.
    Requires the slide to divide the size.
    """
    return windows_from_panes(pane_counts(df, key, time_us, slide), key, size, slide, count_col) \
        .drop("__end_us")


def rank_windows(counts: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """Top ``n`` keys per window end by count (ties to the smaller key), ranked from 1."""
    ranked = top_n(counts, ["window_end"], [F.col(count_col).desc(), F.col(key)], n)
    return ranked.select("window_end", key, count_col, F.col("rank").cast("int"))


def hot_items(behavior: DataFrame, size="60 minutes", slide="5 minutes", n: int = 3,
              behavior_value: str = "pv") -> DataFrame:
    """The ``n`` most viewed items per sliding window end.

    Input rows are behaviour records with ``item_id``, ``behavior`` and
    ``ts`` (epoch seconds).  Only rows whose behaviour equals
    ``behavior_value`` exactly count; ties go to the smaller item id.
    Output: ``window_end, item_id, view_count, rank``.
    """
    views = behavior.where(F.col("behavior") == F.lit(behavior_value))
    counts = sliding_counts_by_pane(views, "item_id", F.col("ts") * F.lit(1_000_000),
                                    size, slide, "view_count")
    return rank_windows(counts, "item_id", "view_count", n)


def ranking_report(ranked: DataFrame, time_text: Column, width: int = 36) -> DataFrame:
    """Render each window's ranking as one multi-line text report.

    ``ranked`` holds ``window_end, item_id, view_count, rank``; the report is
    a rule of ``width`` '=' characters, a ``time:`` line, one line per item
    in rank order, a closing rule and a blank line.  ``time_text`` is the
    formatted window end.
    """
    rule = "=" * width + "\n"
    lines = (ranked.groupBy("window_end")
                   .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "view_count")))
                        .alias("__items")))
    item_lines = F.array_join(F.transform(
        F.col("__items"),
        lambda r: F.format_string("No%d:  item=%d  views=%d\n", r["rank"], r["item_id"], r["view_count"])), "")
    return lines.select(
        "window_end",
        F.concat(F.lit(rule), F.lit("time: "), time_text, F.lit("\n"),
                 item_lines, F.lit(rule), F.lit("\n")).alias("report"))
