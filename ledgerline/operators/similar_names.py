"""Names that differ by a few typing errors, found without comparing all pairs.

A known name is cut into one piece more than the errors allowed, so at least
one piece survives any such errors.  It then stands in the misspelt name too,
shifted by no more places than there were errors.  Equal pieces at possible
places therefore find every candidate, and the edit distance decides within
the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_spacing
from ledgerline.workspace import cut_lineage

SHARES = 8  # tasks that the searched names with one piece are dealt to


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    """Where a piece begins in a name of ``length`` characters cut evenly; pieces count from 0."""
    return F.floor(length * piece / F.lit(pieces)).cast("int")


def _with_pieces(names: DataFrame, pieces: int) -> DataFrame:
    """Every known name once per piece."""
    length, piece = F.char_length("folded"), F.col("piece")
    start, end = _piece_start(length, piece, pieces), _piece_start(length, piece + 1, pieces)
    return names.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))).select(
        "folded", length.alias("length"), "piece", F.substr("folded", start + 1, end - start).alias("part")
    )


def _with_possible_pieces(names: DataFrame, pieces: int) -> DataFrame:
    """Every searched name once per text that a known name's piece may be."""
    own, most = F.char_length("folded"), F.lit(pieces - 1)
    length, piece = F.col("length"), F.col("piece")
    start, end = _piece_start(length, piece, pieces), _piece_start(length, piece + 1, pieces)
    at = start + F.col("shift")
    return (
        names.withColumn("length", F.explode(F.sequence(F.greatest(own - most, F.lit(1)), own + most)))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), most)))
        .withColumn("shift", F.explode(F.sequence(-most, most)))
        .where((at >= 0) & (at + end - start <= own))
        .select("folded", "length", "piece", F.substr("folded", at + 1, end - start).alias("part"))
        .distinct()
    )


def close_names(searched: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs (``searched``, ``known``, ``edits``) of distinct ``folded`` names at most ``max_edits`` apart.

    An edit inserts, deletes or replaces one character.
    """
    pieces = max_edits + 1
    key = ["length", "piece", "part", "share"]
    # Many names share a piece such as a common last word, so its searched names are dealt to several tasks.  The
    # number of tasks is fixed: the rows are few for the distances that they cost.
    tasks = int(searched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.hash("folded"), F.lit(SHARES)).alias("share")
    left = _with_possible_pieces(searched.repartition(tasks, "folded"), pieces).select("*", share).repartition(tasks, *key).alias("s")
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    right = _with_pieces(known, pieces).select("*", shares).repartition(tasks, *key).hint("merge").alias("k")
    edits = F.levenshtein("s.folded", "k.folded", max_edits)
    same_piece = [F.col(f"s.{c}") == F.col(f"k.{c}") for c in key]
    # The distance is part of the join condition, so a frequent piece yields no rows that it rules out.
    near = left.join(right, [*same_piece, edits >= 0])
    return near.select(F.col("s.folded").alias("searched"), F.col("k.folded").alias("known"), edits.alias("edits")).distinct()


def suggested_names(unknown: DataFrame, stored: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each row of ``unknown`` the stored names that it may misspell.

    Both have a distinct ``full_name``; other columns of ``unknown`` are kept.  Case
    and the amount of white space do not count.  Returns ``unknown_name``,
    ``suggested_name``, ``edits`` and the other columns, one row per pair.
    """
    folded = normalize_spacing("full_name").alias("folded")
    # Both are read twice below and may be costly to compute.
    searched = cut_lineage(
        unknown.select(F.col("full_name").alias("unknown_name"), *(c for c in unknown.columns if c != "full_name"), folded)
    )
    known = cut_lineage(stored.select(F.col("full_name").alias("suggested_name"), folded).where("folded <> ''"))
    pairs = close_names(searched.select("folded").distinct(), known.select("folded").distinct(), max_edits)
    return (
        searched.join(pairs, searched["folded"] == pairs["searched"])
        .drop("folded", "searched")
        .join(known.withColumnRenamed("folded", "known"), "known")
        .select("unknown_name", "suggested_name", "edits", *(c for c in unknown.columns if c != "full_name"))
    )
