"""How long texts are in tokens, by the tokenizer library.

For operators that need only lengths; nothing is remembered between texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.text import whole

# How this family of byte-level vocabularies splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same but for runs of white space before a word, which need a look ahead that takes most of the time.
SINGLE_SPACED = PATTERN.replace(r"|\s+(?!\S)", "")
SPACE_RUN = re.compile(r"\s\s")
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=2)
def measure(ranks: bytes) -> Callable[[str], int]:
    """Tokens of a text, special strings counting as one; ``ranks`` is the content of a rank file."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    general, single_spaced = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=known, special_tokens={SPECIAL: len(known)})
        for name, pattern in (("general", PATTERN), ("single-spaced", SINGLE_SPACED))
    )

    def tokens(text: str) -> int:
        encoding = general if SPACE_RUN.search(text) else single_spaced
        return len(encoding.encode_to_numpy(text, allowed_special="all"))

    return tokens


def token_length(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Tokens of each text; a missing one has none."""
    shared = spark.sparkContext.broadcast(ranks)

    @pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        return texts.map(measure(shared.value)).astype("int64")

    return lengths(whole(text))
