"""Approximate aggregates for dashboards over very large histories.

Distinct counts use HyperLogLog++ and quantiles use Spark's percentile
sketch; both merge partial sketches across tasks.  Heavy clients are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import month_key
from ledgerline.functions.text import clean_name, is_blank
from ledgerline.workspace import cut_lineage


def approx_distinct_per_month(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client names per issue month (relative error ~ ``rsd``)."""
    return (
        docs.filter(F.col("date_issued").isNotNull() & F.col("full_name").isNotNull())
        .groupBy(month_key("date_issued").alias("month"))
        .agg(F.approx_count_distinct("full_name", rsd).cast("double").alias("distinct_clients"))
    )


def approx_quantiles_per_year(docs: DataFrame, value: str = "total", accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of ``value`` per issue year."""
    q = F.percentile_approx(F.col(value).cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        docs.filter(F.col(value).isNotNull() & F.col("date_issued").isNotNull())
        .groupBy(F.year("date_issued").cast("int").alias("year"))
        .agg(q.alias("_q"))
        .select("year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_names(extract: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of all rows, with their counts.

    Counts combine within each task first, so a very common name costs one row
    per task.  Rows without a usable name count towards the total only.
    """
    names = extract.select(clean_name(F.col("client_name")).alias("full_name"))
    names = names.select(F.when(~is_blank("full_name"), F.col("full_name")).alias("full_name"))
    # Written once: the total and the shares both come from the counts.
    counts = cut_lineage(names.groupBy("full_name").agg(F.count("*").cast("double").alias("approx_rows")))
    total = counts.agg(F.sum("approx_rows")).first()[0] or 1.0
    return counts.withColumn("share", F.col("approx_rows") / F.lit(total)).where(
        F.col("full_name").isNotNull() & (F.col("share") >= min_share)
    )
