"""Exact token counts of a byte-level BPE vocabulary by a finite-state transducer.

The vocabulary compiles to a deterministic transducer over bytes.  Its state
holds, for every token that may still be growing, where it would start, which
token stands before it and how many tokens that makes; each transition emits
the change in the number of tokens.  States and transitions are built when a
text first needs them.

Tokens never span the start of white space after a word, where every state leads to
the same one.  A chunk of a long text therefore maps any state to its own last
one but for its first and last word, and the maps of chunks compose in any
grouping: one very long document is counted by many tasks.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache, reduce

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.text import whole

CHUNK_CHARS = 1 << 16
# Characters with the Unicode property White_Space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# How byte-level vocabularies of this family split a text before merging.
PARTS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Known words and transitions are forgotten beyond this number, to bound memory.
REMEMBERED = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of texts; ``vocabulary`` is the content of a tokenizer's JSON file."""

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        letters = byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        merges = [tuple(bytes(letters[c] for c in side) for side in pair) for pair in pairs]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.growing = {t[:n] for t in self.tokens for n in range(1, len(t))}
        specials = [t["content"] for t in parsed["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.adjacent: dict[tuple[bytes, bytes], bool] = {}
        self.steps: dict[tuple, tuple] = {}
        self.words: dict[str, int] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short text by merging the pair of lowest rank first."""
        parts = [bytes([b]) for b in text]
        while len(parts) > 1:
            ranked = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if ranked[0] == len(self.rank):
                break
            at = ranked[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether two tokens stay as they are side by side."""
        known = self.adjacent.get((before, token))
        if known is None:
            known = self.merged(before + token) == ([before, token] if before else [token])
            self.adjacent[before, token] = known
        return known

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """Next state and emitted count.  A state lists (text so far, token before it, count there)."""
        emitted, last, alive = 0, b"", []
        for begun, before, count in state:
            grown = begun + bytes([byte])
            if grown in self.tokens and self.may_follow(before, grown):
                emitted, last = count + 1, grown
            if grown in self.growing:
                alive.append((grown, before, count))
        return (*((g, b, n - emitted) for g, b, n in alive), (b"", last, 0)), emitted

    def part_tokens(self, part: bytes) -> int:
        state, total = ((b"", b"", 0),), 0
        for byte in part:
            known = self.steps.get((state, byte))
            if known is None:
                known = self.steps[state, byte] = self.step(state, byte)
            state, emitted = known
            total += emitted
        return total

    def word_tokens(self, word: str) -> int:
        """Tokens of a word with the white space before it; special tokens count as one."""
        count = len(self.special.findall(word))
        pieces = self.special.split(word) if count else [word]
        return count + sum(
            self.part_tokens(part.encode("utf-8", "surrogatepass")) for piece in pieces for part in PARTS.findall(piece)
        )

    def count(self, words: list[str]) -> int:
        known, total = self.words, 0
        if len(known) > REMEMBERED or len(self.steps) > REMEMBERED or len(self.adjacent) > REMEMBERED:
            for memory in (known, self.steps, self.adjacent):
                memory.clear()
        for word in words:
            n = known.get(word)
            if n is None:
                n = known[word] = self.word_tokens(word)
            total += n
        return total

    def _map(self, words: list[str], between: int = 0) -> tuple[str, int | None, str]:
        if len(words) < 2:
            return "".join(words), None, ""
        return words[0], between + self.count(words[1:-1]), words[-1]

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """A chunk's map: its first word, the tokens between, and its last word.

        Both may go on in the chunks beside it.  A chunk within a single word
        has no count.
        """
        return self._map(WORD.findall(text))

    def joined(self, a: tuple, b: tuple) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks; associative."""
        seam = WORD.findall((a[0] if a[1] is None else a[2]) + b[0])
        before = [] if a[1] is None else [a[0]]
        after = [] if b[1] is None else [b[2]]
        return self._map([*before, *seam, *after], (a[1] or 0) + (b[1] or 0))

    def total(self, chunks: list[tuple]) -> int:
        head, between, tail = reduce(self.joined, chunks)
        return self.count([word for word in (head, tail) if word]) + (between or 0)


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    """One compiled transducer per Python worker, which keeps what it has learnt."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is the content of a byte-level BPE tokenizer's JSON file;
    texts get no begin or end tokens.  A null text is empty and has no tokens;
    repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    text = F.col("text")
    chunks = F.when(F.char_length(text) <= CHUNK_CHARS, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    )

    @pandas_udf("struct<head:string,n:long,tail:string>")
    def mapped(texts: pd.Series) -> pd.DataFrame:
        count = counter(shared.value)
        return pd.DataFrame([count.chunk(t) for t in texts], columns=["head", "n", "tail"]).astype({"n": "Int64"})

    @pandas_udf("long")
    def composed(maps: pd.Series) -> pd.Series:
        count = counter(shared.value)
        return pd.Series(
            [count.total([(m["head"], m["n"], m["tail"]) for m in one]) for one in maps], dtype="int64"
        )

    # Documents are numbered before they are cut up.
    numbered = docs.select(
        F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text"), F.monotonically_increasing_id().alias("row_no")
    )
    rows = numbered.select(
        "id",
        "row_no",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.posexplode(chunks).alias("chunk_no", "chunk"),
    )
    one = rows.withColumn("map", mapped("chunk")).groupBy("row_no").agg(
        F.first("id").alias("id"),
        F.first("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("chunk_no", "map"))).alias("maps"),
    )
    return one.select(F.col("id").alias(id_col), "n_bytes", composed("maps.map").alias("n_tokens"))
