"""Which estimate an invoice followed, and which estimates belong to one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def source_estimates(invoices: DataFrame, estimates: DataFrame) -> DataFrame:
    """Every invoice with its client's latest estimate on or before its own date.

    Of several estimates on that day the greatest number counts, NULL lowest.
    Adds ``estimate_number``, ``estimate_date`` and ``days_between``, all NULL
    when the client has no such estimate or the invoice no date.

    Both sides shrink to one row per client and day first, so the ordered pass over a client's history is as
    long as the calendar, however many documents the client has.
    """
    day = ["full_name", "date_issued"]
    dated = "full_name IS NOT NULL AND date_issued IS NOT NULL"
    quoted = estimates.where(dated).groupBy(*day).agg(F.max("estimate_number").alias("estimate_number"))
    quoted = quoted.withColumn("quote", F.struct("estimate_number", F.col("date_issued").alias("estimate_date")))
    days = (
        invoices.where(dated)
        .select(*day, F.lit(None).cast(quoted.schema["quote"].dataType).alias("quote"))
        .distinct()
        .unionByName(quoted.select(*day, "quote"))
        .groupBy(*day)
        .agg(F.first("quote", ignorenulls=True).alias("quote"))
    )
    so_far = Window.partitionBy("full_name").orderBy("date_issued").rowsBetween(Window.unboundedPreceding, 0)
    latest = days.select(*day, F.last("quote", ignorenulls=True).over(so_far).alias("quote")).where("quote IS NOT NULL")
    return invoices.join(latest, day, "left").select(
        *invoices.columns,
        "quote.estimate_number",
        "quote.estimate_date",
        F.date_diff("date_issued", "quote.estimate_date").alias("days_between"),
    )


def quoted_jobs(estimates: DataFrame, invoices: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """A client's successive estimates grouped into jobs, whether each was won, and how its price moved.

    Estimates belong to one job while each is issued at most ``max_gap_days``
    after the one before.  A job is won by an invoice from its first day until the client's next
    job begins.  Estimates without name or date are left out.

    Both tables shrink to one row per client and day before the ordered pass, as in ``source_estimates``.
    """
    day = ["full_name", "date_issued"]
    dated = "full_name IS NOT NULL AND date_issued IS NOT NULL"
    quoted = estimates.where(dated).select(*day, F.lit(True).alias("quoted"), "total")
    billed = invoices.where(dated).select(*day, F.lit(False).alias("quoted"), F.lit(None).alias("total"))
    days = quoted.unionByName(billed).groupBy(*day).agg(
        F.max("quoted").alias("quoted"), F.min("quoted").alias("only_quoted"), F.max("total").alias("total")
    )
    earlier = Window.partitionBy("full_name").orderBy("date_issued").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("full_name").orderBy("date_issued").rowsBetween(Window.unboundedPreceding, 0)
    quote_day = F.when(F.col("quoted"), F.col("date_issued"))
    gap = F.date_diff("date_issued", F.last(quote_day, ignorenulls=True).over(earlier))
    begins = F.when(F.col("quoted") & (gap.isNull() | (gap > max_gap_days)), F.col("date_issued"))
    placed = (
        days.withColumn("begins", begins)
        .withColumn("first_date", F.last("begins", ignorenulls=True).over(so_far))
        .where("first_date IS NOT NULL")
    )
    job = ["full_name", "first_date"]
    jobs = placed.groupBy(*job).agg(
        F.max(quote_day).alias("last_date"),
        F.max(F.when(F.col("begins").isNotNull(), F.col("total"))).alias("opening_total"),
        F.max_by("total", quote_day).alias("closing_total"),
        F.max(~F.col("only_quoted")).alias("won"),
    )
    # Numbers meet their job by client and day, so a client with very many estimates is spread over its days.
    numbers = estimates.where(dated).select(*day, "estimate_number").distinct()
    counts = (
        numbers.join(placed.where("quoted").select(*day, "first_date"), day)
        .groupBy(*job)
        .agg(F.count_distinct("estimate_number").alias("estimates_count"))
    )
    return jobs.join(counts, job).select(*job, "last_date", "estimates_count", "opening_total", "closing_total", "won")
