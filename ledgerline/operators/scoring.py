"""Scoring open leads by how much their estimate history resembles customers'.

A lead is described by features of its estimates (how many, how much, how
recent, over how long).  A logistic regression, trained with Spark ML, learns
from the leads that were open a year before, as they looked on that day, which
of them were invoiced since; the model then scores today's leads.  Training and
scoring run on the executors; only model coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.names import stored_names
from ledgerline.workspace import cut_lineage

# How long a past lead had to become a customer.
OUTCOME_DAYS = 365

FEATURES = (
    "estimates_count",
    "log_estimates_count",
    "log_total_estimated",
    "avg_total",
    "days_since_last",
    "active_days",
    "active_months",
)


def estimate_profiles(clients: DataFrame, estimates: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Features of each stored name that has estimates and no invoice."""
    as_of = F.lit(as_of).cast("date")
    per_name = (
        estimates.filter(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(
            F.count(F.lit(1)).cast("double").alias("estimates_count"),
            F.log1p(F.greatest(F.coalesce(F.sum("total"), F.lit(0)).cast("double"), F.lit(0.0))).alias(
                "log_total_estimated"
            ),
            F.coalesce(F.avg("total"), F.lit(0)).cast("double").alias("avg_total"),
            F.max("date_issued").alias("last_estimate_date"),
            F.coalesce(F.datediff(F.max("date_issued"), F.min("date_issued")), F.lit(0)).cast("double").alias(
                "active_days"
            ),
            F.count_distinct(F.date_trunc("month", F.col("date_issued"))).cast("double").alias("active_months"),
        )
        .withColumn("log_estimates_count", F.log1p("estimates_count"))
        .withColumn(
            "days_since_last", F.coalesce(F.datediff(as_of, F.col("last_estimate_date")), F.lit(3650)).cast("double")
        )
    )
    return per_name.join(stored_names(clients), "full_name", "left_semi").join(
        stored_names(invoices), "full_name", "left_anti"
    )


def past_leads(
    clients: DataFrame, estimates: DataFrame, invoices: DataFrame, as_of: dt.date, days: int = OUTCOME_DAYS
) -> DataFrame:
    """Leads open ``days`` before ``as_of``, as known then; label 1 if invoiced since, else 0.

    Estimates without a date are left out, and names with an undated invoice too.
    """
    then, issued = as_of - dt.timedelta(days=days), F.col("date_issued")
    earlier = invoices.filter(issued.isNull() | (issued <= then))
    since = invoices.filter((issued > then) & (issued <= as_of))
    return (
        estimate_profiles(clients, estimates.filter(issued <= then), earlier, then)
        .join(stored_names(since).withColumn("label", F.lit(1.0)), "full_name", "left")
        .fillna(0.0, ["label"])
    )


def conversion_model(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[assembler, scaler, lr])


def score(model, profiles: DataFrame) -> DataFrame:
    return model.transform(profiles).withColumn(
        "conversion_score", vector_to_array(F.col("probability"))[1].cast("double")
    )


def lead_conversion_scores(
    clients: DataFrame, estimates: DataFrame, invoices: DataFrame, as_of: dt.date
) -> DataFrame:
    """Each open lead with its estimate profile and a 0..1 chance of converting (NULL without past leads)."""
    leads = estimate_profiles(clients, estimates, invoices, as_of)
    # The optimizer passes over the training rows many times; materialize them once.
    past = cut_lineage(past_leads(clients, estimates, invoices, as_of))
    if past.isEmpty():
        scored = leads.withColumn("conversion_score", F.lit(None).cast("double"))
    else:
        scored = score(conversion_model().fit(past), leads)
    return scored.select(
        "full_name",
        F.col("estimates_count").cast("long").alias("estimates_count"),
        "last_estimate_date",
        "conversion_score",
    )
