"""Shaping monthly series into year-by-month views.

A monthly series is a DataFrame of (month 'yyyy-MM', value) with one row per
month that has data.  The grid gives every chosen year twelve slots, fills
months without a row with 0 and blanks months after the report cutoff; the
pivot lays the grid out as one row per year.  Series have one row per month,
so these shapes are small whatever the size of the tables behind them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parse import month_label

MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def with_month_parts(series: DataFrame) -> DataFrame:
    return series.withColumns(
        {
            "year": F.substring("month", 1, 4).cast("int"),
            "month_num": F.substring("month", 6, 2).cast("int"),
        }
    )


def year_month_grid(series: DataFrame, value: str, years=None, as_of: dt.date | None = None) -> DataFrame:
    """(year, month_num, month_label, value) for every kept year and month 1..12.

    Kept years are the listed ``years`` (all years when None) that have at
    least one row.  A month without a row is 0; a month with a row keeps its
    value, NULL included.  In the year of ``as_of``, months after it are NULL.
    """
    parts = with_month_parts(series.filter(F.col("month").isNotNull()))
    if years is not None:
        parts = parts.filter(F.col("year").isin(list(years)))
    kept_years = parts.select("year").distinct()
    slots = kept_years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_num"))
    data = parts.select("year", "month_num", F.col(value).alias("_v"), F.lit(True).alias("_has_row"))
    grid = slots.join(data, ["year", "month_num"], "left")
    filled = F.when(F.col("_has_row"), F.col("_v")).otherwise(F.lit(0).cast(series.schema[value].dataType))
    if as_of is not None:
        filled = F.when(
            (F.col("year") == F.lit(as_of.year)) & (F.col("month_num") > F.lit(as_of.month)), F.lit(None)
        ).otherwise(filled)
    return grid.select(
        F.col("year").cast("int"),
        F.col("month_num").cast("int"),
        month_label(F.col("month_num")).alias("month_label"),
        filled.cast(series.schema[value].dataType).alias("value"),
    )


def year_over_year(grid: DataFrame) -> DataFrame:
    """One row per year with the twelve monthly values as columns Jan..Dec."""
    return grid.groupBy("year").pivot("month_label", list(MONTH_LABELS)).agg(F.first("value"))


def year_over_year_change(series: DataFrame, value: str) -> DataFrame:
    """Each month beside the same month a year earlier, with the percentage change."""
    parts = with_month_parts(series.filter(F.col("month").isNotNull()))
    prev = parts.select(
        (F.col("year") + 1).alias("year"), "month_num", F.col(value).alias("prev_year_total")
    )
    joined = parts.join(prev, ["year", "month_num"], "left")
    change = F.when(
        F.col(value).isNotNull() & F.col("prev_year_total").isNotNull() & (F.col("prev_year_total") != 0),
        (F.col(value) - F.col("prev_year_total")).cast("double") / F.abs(F.col("prev_year_total")).cast("double") * 100,
    )
    return joined.select("month", value, "prev_year_total", change.alias("change_pct"))


def year_to_date(series: DataFrame, value: str) -> DataFrame:
    """Running sum of the value over the months of each year (NULL counted as 0)."""
    parts = with_month_parts(series.filter(F.col("month").isNotNull()))
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = F.sum(F.coalesce(F.col(value), F.lit(0))).over(w).cast(series.schema[value].dataType)
    return parts.select("month", value, ytd.alias("ytd_total"))


def year_spans(series: DataFrame) -> DataFrame:
    """Where each year starts, ends and centres on the timeline of the series' months.

    Positions are 0-based indexes of the months in ascending order.  The series
    has one row per month, so numbering it in one ordered window is cheap.
    """
    months = series.filter(F.col("month").isNotNull()).select("month").distinct()
    positioned = months.withColumn("pos", (F.row_number().over(Window.orderBy("month")) - 1).cast("int"))
    per_year = positioned.groupBy(F.substring("month", 1, 4).cast("int").alias("year")).agg(
        F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"), F.count(F.lit(1)).cast("int").alias("months")
    )
    shaded = (F.row_number().over(Window.orderBy("year")) % 2) == 1
    return per_year.select(
        "year",
        "first_pos",
        "last_pos",
        (F.col("first_pos") + F.floor(F.col("months") / 2)).cast("int").alias("middle_pos"),
        "months",
        shaded.alias("shaded"),
    )
