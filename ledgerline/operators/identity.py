"""Grouping export records that describe one client.

Two records belong together when they share a name or an email address
(compared trimmed and lower-cased), and transitively so.  Every record links to
the first record of each of its keys; clusters are the connected components.
No pair of records within a group is ever formed, so an address shared by a
third of all rows costs one aggregate row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_blank, null_tokens, strip_whitespace
from ledgerline.operators.components import connected_components
from ledgerline.workspace import cut_lineage


def _key(prefix: str, column: str):
    value = F.lower(strip_whitespace(null_tokens(F.col(column))))
    return F.when(~is_blank(value), F.concat(F.lit(prefix), value))


def record_keys(export: DataFrame, id_column: str = "row_pos") -> DataFrame:
    """(id, key) pairs: one for the name and one for the email, where present."""
    keys = F.array(_key("name:", "full_name"), _key("email:", "email_address"))
    return (
        export.select(F.col(id_column).alias("id"), F.explode(keys).alias("key"))
        .filter(F.col("key").isNotNull())
    )


def connected_labels(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, label): the smallest id of each id's connected component.

    ``ids`` has column ``id``; ``links`` has (id, key) pairs joining ids
    through shared keys.
    """
    links = cut_lineage(links.select("id", "key").distinct())
    # Written out, so that Spark can split the records of a very common key.
    firsts = cut_lineage(
        links.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    components = connected_components(links.join(firsts.hint("merge"), "key"), "id", "first")
    return (
        ids.select("id")
        .distinct()
        .join(components.withColumnRenamed("node", "id").hint("merge"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("label"))
    )


def identity_clusters(export: DataFrame) -> DataFrame:
    """(row_pos, cluster_id): cluster_id is the smallest row_pos of the record's cluster."""
    ids = export.select(F.col("row_pos").alias("id"))
    labels = connected_labels(ids, record_keys(export))
    return labels.select(F.col("id").alias("row_pos"), F.col("label").alias("cluster_id"))
