"""Choosing one record per key, and finding the keys that repeat.

Survivor selection is an aggregate (``min_by`` / ``max_by`` over a struct of
the row), not a window: Spark combines it map-side before the shuffle, so a
key that holds a third of all rows costs one small partial row per task
instead of one giant sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MIN = -(2**63)


def _expand(df: DataFrame, key: str, picked: Column, cols: list[str]) -> DataFrame:
    return df.select(key, picked.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def keep_first(df: DataFrame, key: str, position: str = "row_pos") -> DataFrame:
    """One row per ``key`` value (NULL is one group): the row with the lowest ``position``."""
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(position)).alias("_row"))
    return _expand(picked, key, F.col("_row"), cols).select(*df.columns)


def keep_latest(df: DataFrame, key: str, version: str = "source_client_id", position: str = "row_pos") -> DataFrame:
    """One row per ``key``: the highest ``version`` (NULL lowest), ties to the lowest ``position``."""
    cols = [c for c in df.columns if c != key]
    order = F.struct(
        F.col(version).isNotNull(),
        F.coalesce(F.col(version), F.lit(LONG_MIN)),
        -F.col(position),
    )
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return _expand(picked, key, F.col("_row"), cols).select(*df.columns)


def keep_first_name_per_email(df: DataFrame, email: str = "email_address", name: str = "full_name") -> DataFrame:
    """One row per exact address with the name that sorts first in binary order, NULL last."""
    return df.groupBy(email).agg(F.min(name).alias(name)).select(name, email)


def keep_row_with_first_name(df: DataFrame, email: str = "email_address", name: str = "full_name") -> DataFrame:
    """One whole row per exact address: a row whose name sorts first, NULL last."""
    cols = [c for c in df.columns if c != email]
    order = F.struct(F.col(name).isNull(), F.col(name))
    picked = df.groupBy(email).agg(F.min_by(F.struct(*cols), order).alias("_row"))
    return _expand(picked, email, F.col("_row"), cols).select(*df.columns)


def repeated_key_rows(df: DataFrame, key: str, count_name: str = "copies") -> DataFrame:
    """Every row whose ``key`` occurs on at least two rows (NULL keys form one group).

    The counts are aggregated first (one row per key) and joined back with a
    null-safe equi-join; adaptive execution splits a hot key's partition.
    """
    counts = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) >= 2)
        .withColumnRenamed(key, "_key")
    )
    return df.join(counts, df[key].eqNullSafe(counts["_key"]), "inner").drop("_key")


def latest_versions(df: DataFrame, key: Column, order: Column) -> DataFrame:
    """One row per ``key`` with the greatest ``order``, and its number of ``versions``.

    Rows with a NULL key have no other version; they all stay.
    """
    row = F.struct("*").alias("_row")
    keyed = df.select(row, key.alias("_key"), order.alias("_order"))
    latest = (
        keyed.where("_key IS NOT NULL")
        .groupBy("_key")
        .agg(F.max_by("_row", "_order").alias("_row"), F.count("*").alias("versions"))
        .select("_row.*", "versions")
    )
    return latest.unionByName(keyed.where("_key IS NULL").select("_row.*", F.lit(1).cast("long").alias("versions")))
