"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; documents link when theirs differ in few bits.  A
vantage-point tree splits the distinct fingerprints by their Hamming distance
from chosen points.  By the triangle inequality a pair within ``max_bits``
can only be separated near the splitting radius, so fingerprints in that narrow
band join both sides and every pair still meets in some shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.text import whole
from ledgerline.operators.components import connected_components
from ledgerline.workspace import cut_lineage

# The upper part of the tree is fitted on about this many fingerprints.
SAMPLE_SIZE = 1 << 16
SMALLEST_SAMPLE_NODE = 32
# Wanted fingerprints per shard, and the size at which a task compares pairs.
SHARD_SIZE = 25_000
BLOCK_SIZE = 256
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    Letters A-Z count as lower case.  A bit is set when over half of all
    shingle hashes (XXH64, seed 42, repeats included) have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = list(zip(starts, ends[shingle_words - 1 :])) or [(0, len(joined))]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at : at + SHINGLES_AT_ONCE]], dtype=">u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """Add ``fingerprint``; a null text counts as empty."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash(whole(F.col(text_col))))


class VantageTree:
    """Vantage points and radii; an inner node has two children, a leaf a shard number."""

    def __init__(self, sample: np.ndarray, depth: int, max_bits: int):
        self.max_bits = max_bits
        self.n_shards = 0
        self.root = self._grown(sample, depth)

    def _grown(self, sample: np.ndarray, depth: int):
        split = chosen_split(sample, self.max_bits) if depth and len(sample) >= SMALLEST_SAMPLE_NODE else None
        if split is None:
            self.n_shards += 1
            return self.n_shards - 1
        point, radius = split
        inside, outside = sides(sample, point, radius, self.max_bits)
        return point, radius, self._grown(sample[inside], depth - 1), self._grown(sample[outside], depth - 1)

    def shards(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Shard numbers with the fingerprints that belong there or near their border."""
        waiting = [(self.root, prints)]
        while waiting:
            node, here = waiting.pop()
            if isinstance(node, int):
                yield node, here
            elif len(here):
                point, radius, near, far = node
                inside, outside = sides(here, point, radius, self.max_bits)
                waiting += [(near, here[inside]), (far, here[outside])]


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def sides(prints: np.ndarray, point, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints lie within the radius, and which may link to one beyond it."""
    far = distances(prints, point)
    return far <= radius, far > radius - max_bits


def chosen_split(prints: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """The vantage point, of a few tried, and radius that leave the smallest larger side."""
    best = None
    for point in prints[:: max(1, len(prints) // 8)][:8]:
        counts = np.bincount(distances(prints, point), minlength=65).cumsum()
        radius = int(np.searchsorted(counts, len(prints) / 2))
        for r in (radius - 1, radius):
            if 0 <= r < 64:
                outside = len(prints) - (counts[r - max_bits] if r >= max_bits else 0)
                larger = max(int(counts[r]), int(outside))
                if best is None or larger < best[0]:
                    best = larger, point, r
    return best[1:] if best and best[0] <= 0.9 * len(prints) else None


def linked(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a shard within ``max_bits`` of each other.

    The shard is split further until blocks are small.  Within a block each
    fingerprint links to the first one it can reach, so that a large group
    gives as many links as members and not all its pairs.
    """
    waiting = [prints]
    while waiting:
        here = waiting.pop()
        split = chosen_split(here, max_bits) if len(here) > BLOCK_SIZE else None
        if split:
            waiting += [here[side] for side in sides(here, *split, max_bits)]
            continue
        first = np.arange(len(here))
        while True:
            before = first
            for at in range(0, len(here), BLOCK_SIZE):
                near = distances(here[at : at + BLOCK_SIZE, None], here[None, :]) <= max_bits
                least = np.where(near, first[None, :], len(here)).min(axis=1)
                first = np.concatenate([first[:at], least, first[at + BLOCK_SIZE :]])
            if (first == before).all():
                break
        moved = np.flatnonzero(first != np.arange(len(here)))
        yield here[moved], here[first[moved]]


def sampled(prints: DataFrame, total: int, size: int) -> DataFrame:
    """About ``size`` of the ``total`` distinct fingerprints by their hash, however many tasks hold them."""
    return prints.select("fingerprint").where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < int((1 << 40) * min(1, size / max(total, 1)))
    )


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values within ``max_bits``."""
    total = prints.count()
    sample = sampled(prints, total, SAMPLE_SIZE).toPandas()["fingerprint"]
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / SHARD_SIZE))))
    tree = VantageTree(sample.to_numpy(np.int64).view(np.uint64), depth, max_bits)

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, here in tree.shards(batch["fingerprint"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"shard": shard, "fingerprint": here.view(np.int64)})

    def searched(shard: pd.DataFrame) -> pd.DataFrame:
        found = list(linked(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits))
        a, b = (np.concatenate([np.empty(0, np.uint64), *(pair[i] for pair in found)]) for i in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        prints.select("fingerprint")
        .mapInPandas(routed, "shard int, fingerprint long")
        .groupBy("shard")
        .applyInPandas(searched, "a long, b long")
    )


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """Per fingerprint: the first row (``first``: id and row number) of its component."""
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no")
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min(order).alias("first")))
    members = connected_components(near_links(prints, max_bits), "a", "b")
    rooted = prints.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = rooted.groupBy("component").agg(F.min("first").alias("first"))
    # Written, so that the rows of a fingerprint with many copies can be split in joins.
    return cut_lineage(rooted.select("fingerprint", "component").join(first, "component").drop("component"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id among all documents reachable over links of
    at most ``max_bits`` differing bits (null only if all ids in it are).
    Texts without words share fingerprint zero and link like others.  Repeated
    rows stay; an empty table gives an empty result.
    """
    rows = cut_lineage(
        with_fingerprint(
            docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle_words
        ).select("id", F.monotonically_increasing_id().alias("row_no"), "fingerprint")
    )
    return rows.join(_components(rows, max_bits), "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def distinct_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The documents with only the first of each near-duplicate component (smallest id, then first row)."""
    named = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Row numbers must not change between the search and the removal.
    rows = cut_lineage(
        with_fingerprint(named, "text", shingle_words).select(
            "doc", "id", "fingerprint", F.monotonically_increasing_id().alias("row_no")
        )
    )
    slim = rows.select("id", "fingerprint", "row_no")
    surplus = slim.join(_components(slim, max_bits), "fingerprint").where("row_no != first.row_no").select("row_no")
    return rows.join(surplus, "row_no", "left_anti").select("doc.*")
