"""Records of text files whose quoted fields may hold line breaks, read by many tasks.

Whether a line begins a record depends on all quotes before it.  Each line, and
each block of a file, therefore says how it would leave a reader who came to it
outside of quotes, and one who came inside.  Adding that up over the blocks, of
which there are few, tells every block how it starts; then its own lines do.
Only records of several lines are put together in a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.workspace import cut_lineage

BLOCK = ["path", "block"]
# A task sorts the lines of a block, so blocks stay small however large the splits of a file are.
BLOCK_LINES = 1 << 16


def _state_after(begin: int, marks: Column) -> Column:
    """1 if the line ends inside of quotes.  Inside, any quote closes; outside, only one that begins a field opens."""
    return F.aggregate(
        marks, F.lit(begin), lambda inside, mark: F.when((inside == 0) & (F.length(mark) > 1), 1).otherwise(0)
    )


def _carried(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add what earlier rows do to the state: ``turns`` (changes, modulo 2) since it was last ``known``, if ever.

    A row either ends in the state ``fixed`` or, where that is NULL, changes it (``flip`` 1) or not (0).
    """
    here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("anchor", (F.col("fixed") + F.sum("flip").over(here)) % 2)
        .withColumn("turns", F.coalesce(F.sum("flip").over(earlier), F.lit(0)) % 2)
        .withColumn("known", F.last("anchor", ignorenulls=True).over(earlier))
    )


def _inside(begin: Column) -> Column:
    """The state in which a row starts, when its block or file starts in the state ``begin``."""
    return (F.coalesce("known", begin) + F.col("turns")) % 2


def quoted_records(
    spark: SparkSession, paths: list[str], sep: str = ",", backslash_escapes: bool = True, multiline: bool = True
) -> DataFrame:
    """One row per record: ``path``, ``file_no`` (from 1, by path), ``record_no`` (from 1 in its file) and ``record``.

    Records end with a line feed outside of quotes, after an optional carriage
    return.  All line breaks inside of quotes stay as they are.  With
    ``backslash_escapes`` a quote after a backslash neither opens nor closes.  Without ``multiline``
    every line is a record, so an open quote spoils no other.  Blank records are left out.
    """
    value = F.col("value")
    bare = F.regexp_replace(value, r"\\.", "") if backslash_escapes else value
    line = F.concat(F.lit(sep), F.replace(bare, F.lit('""'), F.lit("")))
    marks = F.regexp_extract_all(line, F.lit(f'{re.escape(sep)}?"'), F.lit(0)) if multiline else F.array().cast("array<string>")
    order = Window.partitionBy(*BLOCK).orderBy("line_no")
    line_no = F.monotonically_increasing_id()
    part_of_split = F.floor(line_no.bitwiseAND((1 << 33) - 1) / BLOCK_LINES)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        (F.shiftleft(F.col("_metadata.file_block_start"), 17) + part_of_split).alias("block"),
        line_no.alias("line_no"),
        "value",
        _state_after(0, marks).alias("from_outside"),
        _state_after(1, marks).alias("from_inside") if multiline else F.lit(0).alias("from_inside"),
    )
    fixed = F.when(F.col("from_outside") == F.col("from_inside"), F.col("from_outside"))
    flip = F.when(F.col("from_outside") > F.col("from_inside"), 1).otherwise(0)
    lines = _carried(lines.withColumns({"fixed": fixed, "flip": flip}), order)

    # Blocks in the same terms, and the records that begin in them in either case.
    last = F.max_by(F.struct("known", "anchor", "turns", "flip"), "line_no").alias("last")
    begun = [F.count_if(_inside(F.lit(state)) == 0).alias(f"n{state}") for state in (0, 1)]
    in_file = Window.partitionBy("path").orderBy("block")
    blocks = lines.groupBy(*BLOCK).agg(last, *begun).select(
        *BLOCK, "n0", "n1", F.coalesce("last.anchor", "last.known").alias("anchor"), ((F.col("last.turns") + F.col("last.flip")) % 2).alias("flips")
    )
    blocks = blocks.select(
        *BLOCK,
        "n0",
        "n1",
        ((F.col("anchor") + F.col("flips")) % 2).alias("fixed"),
        F.when(F.col("anchor").isNull(), F.col("flips")).otherwise(0).alias("flip"),
    )
    starts = _carried(blocks, in_file).withColumn("starts_inside", _inside(F.lit(0)))
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.expr("if(starts_inside = 0, n0, n1)")).over(earlier), F.lit(0))
    file_no = F.dense_rank().over(Window.orderBy("path"))
    starts = cut_lineage(starts.select(*BLOCK, "starts_inside", before.alias("records_before"), file_no.alias("file_no")))

    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        lines.join(F.broadcast(starts), BLOCK)
        .withColumn("begins", (_inside(F.col("starts_inside")) == 0).cast("int"))
        .withColumn("record_no", F.col("records_before") + F.sum("begins").over(so_far))
    )
    one_line = (F.col("begins") == 1) & (F.col("from_outside") == 0)
    key = ["path", "file_no", "record_no"]
    joined = F.array_join(F.array_sort(F.collect_list(F.struct("block", "line_no", "value"))).getField("value"), "\n")
    records = numbered.where(one_line).select(*key, F.col("value").alias("record")).unionByName(
        numbered.where(~one_line).groupBy(*key).agg(joined.alias("record"))
    )
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")


def with_doubled_quotes(record: Column) -> Column:
    """A record with backslash escapes in the dialect that doubles quotes and has no other escape."""
    quotes = F.regexp_replace(record, r'(?<!\\)((?:\\\\)*)\\"', '$1""')
    return F.regexp_replace(quotes, r"\\\\", r"\\")


def parsed(record: Column, schema: str, sep: str = ",") -> Column:
    """The fields of a record with doubled quotes; empty ones are NULL, all others exactly as written."""
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "emptyValue": ""}
    return F.from_csv(record, schema, options)
