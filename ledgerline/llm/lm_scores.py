"""Scoring texts with a word bigram model by deleted interpolation.

The probability of a word is a mixture of its maximum-likelihood estimates
after the word before it, on its own, and of a uniform share.  The weights
depend on how frequent the word before is.  They are learned by expectation
maximisation on held-out counts: every training document is predicted from the
counts of all others.

The corpus is encoded once in blocks of about a million words.  A block asks
for the counts of its distinct words and pairs, sorted and packed, so neither a
row per word nor a table of counts travels to every task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import whole
from ledgerline.workspace import cut_lineage

BLOCK_TOKENS = 1_000_000
# Distinct words and pairs are counted in parts of about this many requests.
PART_TOKENS = 2_000_000
# A text ends with a token of its own, which no word can be.
END = b""
START_HASH = np.uint64(0x9E3779B97F4A7C15)
# Classes of context frequency: 0, 1, 2-3, 4-7, ...
N_BUCKETS = 40
# Ratios of estimates are told apart to this fraction of a factor e when weights are learned.
RATIO_STEPS = 4
# More than the steps between the least and the largest ratio.
RATIO_SPAN = 1 << 12
LEAST_WEIGHT = 1e-6


def planes(numbers: np.ndarray) -> bytes:
    """Numbers compressed, with their first bytes side by side, then their second ones.

    Many blocks may travel to a Python worker at once, so they are small there already.
    """
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as their differences."""
    return planes(np.diff(ascending, prepend=np.uint64(0)))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


class Block:
    """Encoded texts: words as numbers, and the keys whose counts are needed.

    Keys of single words are even, those of pairs odd.
    """

    def __init__(self, row):
        words = np.frombuffer(row.words, np.uint64)
        self.tokens = from_planes(row.tokens, np.int32)
        self.lengths = np.asarray(row.lengths, np.int64)
        self.learns = np.repeat(np.asarray(row.learns, bool), self.lengths)
        starts = np.zeros(len(self.tokens), bool)
        starts[np.cumsum(self.lengths)[:-1]] = True
        starts[:1] = True
        hashes = words[self.tokens]
        before = np.where(starts, START_HASH, np.roll(hashes, 1))
        pairs = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes
        one = np.uint64(1)
        self.keys, places = np.unique(np.concatenate([words & ~one, pairs | one]), return_inverse=True)
        self.word = places[: len(words)][self.tokens]
        self.pair = places[len(words) :]
        # A text's first word follows its start, which is as frequent as its end.
        end = self.word[-1]
        self.before = np.where(starts, end, np.roll(self.word, 1))

    def learned_counts(self) -> np.ndarray:
        size = len(self.keys)
        return sum(np.bincount(x[self.learns], minlength=size) for x in (self.word, self.pair))

    def own_counts(self, places: np.ndarray) -> np.ndarray:
        """How often each token's key occurs in its own text."""
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        _, which, n = np.unique(text * len(self.keys) + places, return_inverse=True, return_counts=True)
        return n[which]


def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts in blocks; columns ``id``, ``learns`` and ``text`` come in."""
    ids, learns, lengths, tokens, numbers = [], [], [], [], {}

    def block() -> pd.DataFrame:
        words = np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)
        packed_tokens = planes(np.array(tokens, np.int32))
        row = uuid.uuid4().hex, ids, learns, lengths, packed_tokens, words.tobytes()
        return pd.DataFrame([row], columns=["block", "ids", "learns", "lengths", "tokens", "words"])

    for batch in batches:
        for row in batch.itertuples(index=False):
            words = row.text.encode("utf-8", "surrogatepass").lower().split()
            words.append(END)
            tokens += [numbers.setdefault(w, len(numbers)) for w in words]
            ids.append(None if pd.isna(row.id) else row.id)
            learns.append(bool(row.learns))
            lengths.append(len(words))
            if len(tokens) >= BLOCK_TOKENS:
                yield block()
                ids, learns, lengths, tokens, numbers = [], [], [], [], {}
    if tokens:
        yield block()


def _model(blocks: DataFrame) -> tuple[DataFrame, int, int]:
    """Blocks with the counts they asked for; training tokens and distinct ones."""
    n_tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    n_parts = (blocks.agg(F.sum(n_tokens)).head()[0] or 0) // PART_TOKENS + 1

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = Block(row)
                counts = block.learned_counts().astype(np.uint32)
                # Equal ranges of keys, which are hashes.
                part = ((block.keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
                parts, at = np.unique(part, return_index=True)
                for p, keys, n in zip(parts, np.split(block.keys, at[1:]), np.split(counts, at[1:])):
                    yield pd.DataFrame({"part": [p], "block": [row.block], "keys": [packed(keys)], "counts": [planes(n)]})

    def answered(requests: pd.DataFrame) -> pd.DataFrame:
        keys = [unpacked(x) for x in requests["keys"]]
        own = np.concatenate([from_planes(x, np.uint32) for x in requests["counts"]])
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, weights=own).astype(np.int64)
        single = total[(distinct & np.uint64(1)) == 0]
        answers = np.split(total[which], np.cumsum([len(k) for k in keys])[:-1])
        out = requests[["part", "block"]].assign(counts=[planes(a) for a in answers], n_tokens=0, n_types=0)
        out.loc[out.index[0], ["n_tokens", "n_types"]] = int(single.sum()), int((single > 0).sum())
        return out

    requests = blocks.select("block", "lengths", "learns", "tokens", "words").mapInPandas(
        asked, "part long, block string, keys binary, counts binary"
    )
    answers = cut_lineage(
        requests.groupBy("part").applyInPandas(
            answered, "part long, block string, counts binary, n_tokens long, n_types long"
        )
    )
    size = answers.agg(F.sum("n_tokens").alias("tokens"), F.sum("n_types").alias("types")).head()
    by_block = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("answers"))
    known = by_block.select("block", F.col("answers.counts").alias("counts"))
    return cut_lineage(blocks.join(known, "block")), size.tokens or 0, size.types or 0


def _buckets(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(float))[1], N_BUCKETS - 1)


def _ratio_counts(batches: Iterator[pd.DataFrame], n_tokens: int, n_types: int) -> Iterator[pd.DataFrame]:
    """Held-out tokens by context class and the ratios of their estimates to the uniform share."""

    def steps(estimate: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            ratio = np.log(np.maximum(estimate, 0) * (n_types + 1)) * RATIO_STEPS
        return np.where(estimate > 0, np.round(np.maximum(ratio, -400)), -999).astype(int)

    for batch in batches:
        for row in batch.itertuples(index=False):
            block, counts = Block(row), np.concatenate([from_planes(x, np.int64) for x in row.counts])
            text_tokens = np.repeat(block.lengths, block.lengths)
            word = counts[block.word] - block.own_counts(block.word)
            pair = counts[block.pair] - block.own_counts(block.pair)
            # A context occurs once in its own text for each of the pairs it begins there.
            before = counts[block.before] - block.own_counts(block.before)
            after = steps(np.where(before > 0, np.minimum(pair / np.maximum(before, 1), 1), 0))
            alone = steps(word / np.maximum(n_tokens - text_tokens, 1))
            # All three in one number, which takes far less memory to count than rows do.
            learned = (_buckets(np.maximum(before, 0)) * RATIO_SPAN + after + 1000) * RATIO_SPAN + alone + 1000
            found, n = np.unique(learned[block.learns], return_counts=True)
            found, alone = np.divmod(found, RATIO_SPAN)
            bucket, after = np.divmod(found, RATIO_SPAN)
            yield pd.DataFrame({"bucket": bucket, "after": after - 1000, "alone": alone - 1000, "n": n})


def learned_weights(ratios: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Weights (pair, word, uniform) per context class by expectation maximisation."""
    weights = np.full((N_BUCKETS, 3), 1 / 3)
    bucket, n = ratios["bucket"].to_numpy(int), ratios["n"].to_numpy(float)
    size = [np.where(ratios[c] == -999, 0, np.exp(ratios[c] / RATIO_STEPS)) for c in ("after", "alone")]
    estimates = np.stack([*size, np.ones(len(ratios))], axis=1)
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (n / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, k], N_BUCKETS) for k in range(3)], axis=1)
        seen = sums.sum(axis=1) > 0
        weights[seen] = np.maximum(sums[seen] / sums[seen].sum(axis=1, keepdims=True), LEAST_WEIGHT)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def text_scores(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of every text under a model learned from those not held out.

    Letters A-Z count as lower case; a text's end is a token.  Returns the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, 0.1 added to each count)
    and ``score``.  A null text counts as empty, a null ``held_out`` as false;
    repeated rows stay.  Without training texts every token gets the uniform share.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType
    # Ids pass through pandas as text, which keeps large numbers exact beside missing ones.
    rows = docs.select(
        F.col(id_col).cast("string").alias("id"),
        (~F.coalesce(held_out, F.lit(False))).alias("learns"),
        whole(F.col(text_col)).alias("text"),
    )
    schema = "block string, ids array<string>, learns array<boolean>, lengths array<int>, tokens binary, words binary"
    blocks, n_tokens, n_types = _model(cut_lineage(rows.mapInPandas(encoded, schema)))
    # At most one row per class and pair of rounded ratios, whatever the size of the corpus.
    ratios = (
        blocks.mapInPandas(lambda b: _ratio_counts(b, n_tokens, n_types), "bucket long, after long, alone long, n long")
        .groupBy("bucket", "after", "alone")
        .agg(F.sum("n").alias("n"))
    )
    weights = learned_weights(ratios.toPandas())

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block, counts = Block(row), np.concatenate([from_planes(x, np.int64) for x in row.counts])
                word, pair, before = counts[block.word], counts[block.pair], counts[block.before]
                mixture = weights[_buckets(before)]
                chance = (
                    mixture[:, 0] * pair / np.maximum(before, 1)
                    + mixture[:, 1] * word / max(n_tokens, 1)
                    + mixture[:, 2] / (n_types + 1)
                )
                base = np.log10((word + 0.1) / (n_tokens + 0.1 * (n_types + 1)))
                at = np.cumsum(block.lengths) - block.lengths
                yield pd.DataFrame(
                    {
                        "id": row.ids,
                        "held_out": ~np.asarray(row.learns, bool),
                        "n_tokens": block.lengths,
                        "n_known": np.add.reduceat((word > 0).astype(np.int64), at),
                        "train_tokens": n_tokens,
                        "base_score": np.add.reduceat(base, at),
                        "score": np.add.reduceat(np.log10(chance), at),
                    }
                )

    schema = "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.mapInPandas(scored, schema).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
