"""Removing passages that repeat across documents.

A passage is cut into stretches: from every line the fewest lines forth, and the
fewest lines back, that have enough words.  Each line of a long enough passage
lies in a stretch that is within the passage, so a line repeats exactly if one
of its stretches stands in an earlier document.  A rolling hash over the hashes
of lines proposes equal stretches; they are then compared as text with the
first document that has them, and what is equal goes.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.text import whole
from ledgerline.workspace import cut_lineage

# The rolling hash is a polynomial in BASE modulo a prime that fits a long.
PRIME = (1 << 61) - 1
BASE = 0x1F3D5B79A2C4E687


def stretches(lines: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """(start, end, hash) of the shortest runs of lines with ``min_words`` words from and up to every line."""
    n = len(lines)
    words = list(accumulate((len(x.split()) for x in lines), initial=0))
    ends = ((i, bisect_left(words, words[i] + min_words, i + 1)) for i in range(n))
    starts = ((bisect_right(words, words[j] - min_words, 0, j) - 1, j) for j in range(1, n + 1))
    runs = {(i, j) for i, j in ends if j <= n} | {(i, j) for i, j in starts if i >= 0}
    if not runs:
        return []
    hashes = (xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass")) for x in lines)
    rolled = list(accumulate(hashes, lambda a, h: (a * BASE + h) % PRIME, initial=0))
    powers = list(accumulate(range(max(j - i for i, j in runs)), lambda p, _: p * BASE % PRIME, initial=1))
    return [(i, j, (rolled[j] - rolled[i] * powers[j - i]) % PRIME) for i, j in sorted(runs)]


def covering(runs: list) -> list:
    """The fewest of the runs that cover the same lines as all of them."""
    runs = sorted(runs, key=lambda r: r["start"])
    chosen, i, reach = [], 0, 0  # lines before reach are done
    while i < len(runs):
        reach = max(reach, runs[i]["start"])
        best = runs[i]
        while i < len(runs) and runs[i]["start"] <= reach:
            best = max(best, runs[i], key=lambda r: r["end"])
            i += 1
        if best["end"] > reach:
            chosen.append(best)
            reach = best["end"]
    return chosen


def without_repeats(text: str, repeats: list) -> str:
    """The text less its runs of lines that equal the other document's ``passage``."""
    lines = text.split("\n")
    gone = [False] * len(lines)
    for r in repeats:
        start, end = r["start"], r["end"]
        if "\n".join(lines[start:end]) == r["passage"]:
            gone[start:end] = [True] * (end - start)
    return "\n".join(line for line, repeated in zip(lines, gone) if not repeated)


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """The documents, their texts without passages that an earlier document has.

    A passage is a run of whole lines, or a single one, with at least ``min_words``
    words, all of it in one earlier document.  The document with the smallest id
    keeps it (null ids come last, then the first row read).  All rows and columns
    stay, also where nothing is left of a text; a null text stays null.  Repeats
    within one document stay.
    """
    rows = cut_lineage(
        docs.select(
            F.struct("*").alias("doc"),
            F.struct(
                F.col(id_col).isNull().alias("no_id"),
                F.col(id_col).alias("id"),
                F.monotonically_increasing_id().alias("row_no"),
            ).alias("rank"),
        )
    )
    body = whole(F.col(f"doc.`{text_col}`"))
    run = "struct<start:int,end:int,hash:long>"

    @pandas_udf(f"array<{run}>")
    def cuts(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"start": i, "end": j, "hash": h} for i, j, h in stretches(t.split("\n"), min_words)] for t in texts]
        )

    found = cut_lineage(rows.select("rank", F.inline(cuts(body))))
    # The first document of every stretch that several documents have.
    first = cut_lineage(
        found.groupBy("hash")
        .agg(F.min(F.struct("rank", "start", "end")).alias("first"), F.max("rank").alias("last"))
        .where("first.rank != last")
        .select("hash", F.col("first.rank.row_no").alias("first_row"), "first.start", "first.end")
    )

    @pandas_udf(f"array<{run}>")
    def cover(runs: pd.Series) -> pd.Series:
        return pd.Series([covering(r) for r in runs])

    # Stretches overlap; texts are fetched only for as many as cover the repeated lines.
    repeated = cut_lineage(
        found.select("hash", F.col("rank.row_no").alias("row_no"), "start", "end")
        .join(first.select("hash", "first_row"), "hash")
        .where("row_no != first_row")
        .groupBy("row_no")
        .agg(F.collect_list(F.struct("start", "end", "hash")).alias("runs"))
        .select("row_no", F.inline(cover("runs")))
    )

    @pandas_udf("array<struct<hash:long,passage:string>>")
    def passages(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        def of(text: str, items) -> list[dict]:
            lines = text.split("\n")
            return [{"hash": w["hash"], "passage": "\n".join(lines[w["start"] : w["end"]])} for w in items]

        return pd.Series([of(t, items) for t, items in zip(texts, wanted)])

    wanted = (
        first.join(repeated.select("hash").distinct(), "hash")
        .groupBy(F.col("first_row").alias("row_no"))
        .agg(F.collect_list(F.struct("hash", "start", "end")).alias("wanted"))
    )
    sources = cut_lineage(
        rows.select("rank.row_no", body.alias("text"))
        .join(wanted, "row_no")
        .select(F.inline(passages("text", "wanted")))
    )
    repeats = (
        repeated.join(sources, "hash")
        .groupBy("row_no")
        .agg(F.collect_list(F.struct("start", "end", "passage")).alias("repeats"))
    )

    @pandas_udf("string")
    def cleaned(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_repeats(t, r) for t, r in zip(texts, repeats)], dtype=object)

    # Spark repeats a deterministic function in filters on its result.
    once = cleaned.asNondeterministic()
    text = F.when(F.col(f"doc.`{text_col}`").isNotNull(), once(body, "repeats"))
    joined = rows.withColumn("row_no", F.col("rank.row_no")).join(repeats, "row_no", "left")
    return joined.select(
        *(text.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns)
    )
