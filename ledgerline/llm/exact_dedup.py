"""Exact de-duplication of documents that differ in white space at most.

Frequent texts would send a large share of all rows to one task.  A mergeable
frequent-items sketch (a Misra-Gries summary) proposes such digests, an exact
count verifies them, and the few winners are broadcast, so that their copies
are settled where they are read.  All other digests meet in a shuffle.
Only digests and lengths travel, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import whole, without_white_space
from ledgerline.workspace import cut_lineage

# Size of the frequent-items summary of each task, and how many of its digests
# are broadcast at most.  A digest with over 0.4 % of all rows is always found.
SUMMARY_SLOTS = 1024
BROADCAST_DIGESTS = 512
# Summaries are merged in this many groups first, so no task merges them all.
MERGE_GROUPS = 64


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are identical without white space.  Of equal
    texts the longest original stays, then the one with the smallest id (a
    null id comes last), then the first row read, so exactly one row of a group
    has ``kept`` set even if ids repeat.  A null text counts as empty; an empty
    table gives an empty result.  Other columns are ignored.
    """
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_col).alias("id"),
            F.char_length(whole(F.col(text_col))).alias("n_chars"),
            F.sha2(without_white_space(F.col(text_col)), 256).alias("digest"),
        )
    )
    # At most BROADCAST_DIGESTS rows, whatever the size of the input.
    frequent = cut_lineage(_groups(rows.join(F.broadcast(_frequent_digests(rows)), "digest", "left_semi")))
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti")
    # Written first: the join below then splits the rows of a large group.
    repeated = cut_lineage(_groups(rest).where("group_size > 1"))
    settled = rows.join(F.broadcast(frequent), "digest").unionByName(
        rest.join(repeated, "digest", "left"), allowMissingColumns=True
    )
    alone = F.col("group_size").isNull()
    return settled.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("first.row_no") == F.col("row_no"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _frequent_digests(rows: DataFrame) -> DataFrame:
    """Digests that may hold a large share of the rows, by mergeable summaries."""
    return (
        rows.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(F.expr(f"approx_top_k_accumulate(digest, {SUMMARY_SLOTS})").alias("summary"))
        # Grouped, since a task without summaries cannot take part in combining them.
        .groupBy(F.lit(0).alias("all"))
        .agg(F.expr(f"approx_top_k_combine(summary, {SUMMARY_SLOTS})").alias("summary"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(summary, {BROADCAST_DIGESTS})")).alias("top"))
        .where("top.count > 1")
        .select(F.col("top.item").alias("digest"))
    )


def _groups(rows: DataFrame) -> DataFrame:
    """Per digest: the row that stays and the number of rows."""
    order = F.struct((-F.col("n_chars")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id", "row_no")
    return rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
