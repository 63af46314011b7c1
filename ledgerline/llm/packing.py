"""Packing documents into training sequences of several permitted lengths.

Documents are dealt to shards at random, and each shard is packed by best fit:
the longest pieces first, each into the open sequence that it fills best.  When
none has room, a new sequence of the least costly permitted length is opened.
At the end each sequence shrinks to the smallest length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.workspace import cut_lineage

# Documents per shard: enough for tight packing, few enough for one task.
SHARD_ROWS = 50_000


def cost(length: int, attention_tokens: int) -> float:
    """What a sequence costs: its tokens, plus attention that grows with their square."""
    return length * (1 + length / attention_tokens)


def packed(sizes: Sequence[int], lengths: Sequence[int], attention_tokens: int = 16_384) -> list[tuple[int, int, int]]:
    """(sequence, offset, sequence length) for each piece, in the order given.

    No piece may exceed the largest length.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    ascending = sorted(sizes)
    sums = [0]
    for size in ascending:
        sums.append(sums[-1] + size)
    room: list[tuple[int, int]] = []  # (free tokens, sequence), ascending
    used: list[int] = []
    capacity: list[int] = []
    place = [(0, 0)] * len(sizes)
    for rank, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            sequence = len(used)
            waiting = len(sizes) - rank - 1  # the shortest pieces, which are yet to come

            def cost_per_token(length: int) -> float:
                free = length - size
                fitting = sums[min(waiting, bisect_left(ascending, free + 1))]
                filled = max(1, size + min(free, fitting))
                shrunk = lengths[bisect_left(lengths, min(filled, length))]
                return cost(shrunk, attention_tokens) / filled

            free = min((x for x in lengths if x >= size), key=cost_per_token)
            used.append(0)
            capacity.append(free)
        place[i] = sequence, used[sequence]
        used[sequence] += size
        if free > size:
            insort(room, (free - size, sequence))
    final = [lengths[bisect_left(lengths, n)] for n in used]
    return [(sequence, offset, final[sequence]) for sequence, offset in place]


def packed_sequences(
    docs: DataFrame, id_col: str, tokens: Column, lengths: Sequence[int] = (512, 1024, 2048, 4096)
) -> DataFrame:
    """Where every token of every document goes.

    One row per piece: the document's id, ``start`` and ``n_tokens`` of the piece in the document,
    ``sequence_id``, ``position`` in the sequence and ``sequence_length``.
    A document longer than the largest length is cut into full sequences and a
    rest.  A document without tokens (or with a null count) gets one empty
    piece, so every row appears; repeated and null ids are packed like others.
    """
    longest = max(lengths)
    kind = docs.select(F.col(id_col)).schema[0].dataType
    # Ids pass through pandas as text, which keeps large numbers exact beside missing ones.
    counted = docs.select(F.col(id_col).cast("string").alias("id"), F.greatest(F.coalesce(tokens.cast("long"), F.lit(0)), F.lit(0)).alias("size"))
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(longest))
    pieces = cut_lineage(
        counted.select("id", "size", F.explode(starts).alias("start")).select(
            "id", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("n_tokens")
        )
    )
    full = F.col("n_tokens") == longest
    rest = pieces.where(~full)
    n_shards = rest.count() // SHARD_ROWS + 1
    shard = F.pmod(F.xxhash64("id", "start", F.monotonically_increasing_id()), F.lit(n_shards))

    def pack(shard_rows: pd.DataFrame) -> pd.DataFrame:
        rows = shard_rows.sort_values(["id", "start", "n_tokens"], kind="stable").reset_index(drop=True)
        where = packed(rows["n_tokens"].tolist(), lengths)
        rows["sequence"], rows["position"], rows["sequence_length"] = zip(*where)
        rows["sequence_id"] = rows["shard"].astype(str) + "-" + rows["sequence"].astype(str)
        return rows[["id", "start", "n_tokens", "sequence_id", "position", "sequence_length"]]

    schema = "id string, start long, n_tokens long, sequence_id string, position long, sequence_length long"
    packed_rest = rest.withColumn("shard", shard).groupBy("shard").applyInPandas(pack, schema)
    alone = pieces.where(full).select(
        "id",
        F.col("start").cast("long").alias("start"),
        "n_tokens",
        F.concat(F.lit("full-"), F.monotonically_increasing_id().cast("string")).alias("sequence_id"),
        F.lit(0).cast("long").alias("position"),
        F.lit(longest).cast("long").alias("sequence_length"),
    )
    return packed_rest.unionByName(alone).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
