"""Language identification that also finds where a text changes its language.

Each letter with its two neighbours says how likely every language is; a word's
score is their sum.  The script that a word is written in rules out languages
that do not use it.  The most likely sequence of languages, where every change
costs a penalty, then labels the words, so that a foreign name changes nothing
and a foreign paragraph becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.text import whole

UNKNOWN = "und"
# First code point of each range and the script of its letters.
SCRIPTS = [
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "other"),
    (0x0750, "Arabic"),
    (0x0780, "other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "other"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "other"),
    (0x0E00, "Thai"),
    (0x0E80, "other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xD800, "other"),
    (0xF900, "Han"),
    (0xFB00, "other"),
    (0x20000, "Han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
# A language may use a script that has at least this share of its letters.
SCRIPT_SHARE = 0.01

# Letters with their neighbours are counted in so many classes, by hash.
CLASS_BITS = 16
CLASSES = 1 << CLASS_BITS
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
SMOOTHING = 0.5
# Characters, and scores, that are worked on at once.
GROUP_CHARS = 1 << 22


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0 if it is none), and the number of its script."""
    letters = np.zeros(0x110000, np.uint32)
    for point in range(len(letters)):
        if chr(point).isalpha():
            lower = chr(point).lower()
            letters[point] = ord(lower) if len(lower) == 1 else point
    firsts, names = zip(*SCRIPTS)
    ends = [*firsts[1:], len(letters)]
    numbers = [SCRIPT_NAMES.index(name) for name in names]
    return letters, np.repeat(np.array(numbers, np.uint8), np.diff([0, *ends]))


class Letters:
    """All letters of some texts, as classes, with the words and texts that they form."""

    def __init__(self, texts: list[str]):
        lower, script = letter_tables()
        # The breaks keep the words of neighbouring texts apart.
        points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        folded = lower[points]
        self.place = np.flatnonzero(folded)
        near = [folded[self.place + d] * factor for d, factor in zip((-1, 0, 1), FACTORS)]
        self.classes = (near[0] + near[1] + near[2]) >> np.uint32(32 - CLASS_BITS)
        self.scripts = script[points[self.place]]
        # A word's number of letters and first letter; a text's number of words and place.
        self.first = np.flatnonzero(np.diff(self.place, prepend=-1) > 1)
        self.size = np.diff(self.first, append=len(self.place))
        self.text_place = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.text_first = np.searchsorted(self.place[self.first], self.text_place)


def grouped(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in groups of bounded size (a single text stays whole)."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class LanguageModel:
    """What each language's letters look like, and which scripts it uses."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has the columns label, class and n; classes from CLASSES on stand for scripts."""
        self.languages = sorted(counts["label"].unique())
        n = np.zeros((CLASSES + len(SCRIPT_NAMES), len(self.languages)))
        column = {label: i for i, label in enumerate(self.languages)}
        np.add.at(n, (counts["class"].to_numpy(int), counts["label"].map(column).to_numpy(int)), counts["n"].to_numpy(float))
        letters, scripts = n[:CLASSES] + SMOOTHING, n[CLASSES:]
        self.scores = np.log(letters / letters.sum(axis=0)).astype(np.float32)
        self.uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        share = scripts.sum(axis=0) / max(scripts.sum(), 1)
        self.prior = np.log(np.maximum(share, 1e-9)).astype(np.float32)

    def word_scores(self, letters: Letters, penalty: float) -> np.ndarray:
        """Per word how far each language lies behind the likeliest, at most twice the penalty."""
        out = np.zeros((len(letters.first), len(self.languages)), np.float32)
        step = max(1, GROUP_CHARS // len(self.languages))
        bounds = np.unique(np.searchsorted(letters.first, np.arange(0, len(letters.place) + step, step)))
        for a, b in zip(bounds, bounds[1:]):
            begin = letters.first[a]
            end = letters.first[b] if b < len(letters.first) else len(letters.place)
            out[a:b] = np.add.reduceat(self.scores[letters.classes[begin:end]], letters.first[a:b] - begin, axis=0)
        uses = self.uses[letters.scripts[letters.first]]
        # Where no known language uses the script, none is ruled out.
        out[~uses & uses.any(axis=1, keepdims=True)] = -np.inf
        return np.maximum(out - out.max(axis=1, keepdims=True), -2 * penalty)

    def word_languages(self, letters: Letters, penalty: float) -> np.ndarray:
        """The language of every word on the likeliest path through its text.

        All texts take their steps together, the longest first, so that those
        still going on are always the first ones.
        """
        scores = self.word_scores(letters, penalty)
        sizes = np.diff(letters.text_first)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = letters.text_first[:-1][order], sizes[order]
        going = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes.max(initial=0)), side="right")
        best = np.zeros(len(scores), np.int32)
        changed = np.zeros(scores.shape, bool)
        # How far each language lies behind the best so far; a change is worth it beyond the penalty.
        behind = np.tile(self.prior - self.prior.max(), (len(sizes), 1))
        for step, n in enumerate(going):
            word = first[:n] + step
            behind = behind[:n]
            changed[word] = behind < -penalty
            behind = np.maximum(behind, -penalty) + scores[word]
            best[word] = behind.argmax(axis=1)
            behind -= behind.max(axis=1, keepdims=True)
        label = best.copy()
        for step in range(len(going) - 2, -1, -1):
            word = first[: going[step + 1]] + step
            after = label[word + 1]
            label[word] = np.where(changed[word + 1, after], best[word], after)
        return label

    def described(self, texts: list[str], penalty: float) -> pd.DataFrame:
        """Per text the language with most letters, its share of them, and all spans."""
        letters = Letters(texts)
        if not self.languages or not len(letters.first):
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "spans": [[] for _ in texts]})
        label = self.word_languages(letters, penalty)
        text = np.repeat(np.arange(len(texts)), np.diff(letters.text_first))
        share = np.zeros((len(texts), len(self.languages)))
        np.add.at(share, (text, label), letters.size)
        total = share.sum(axis=1)

        begins = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
        ends = np.append(begins[1:], len(label)) - 1
        start = letters.place[letters.first[begins]] - letters.text_place[text[begins]]
        end = letters.place[letters.first[ends] + letters.size[ends] - 1] + 1 - letters.text_place[text[begins]]
        spans: list[list[dict]] = [[] for _ in texts]
        for t, a, b, which in zip(text[begins].tolist(), start.tolist(), end.tolist(), label[begins].tolist()):
            spans[t].append({"start": a, "end": b, "lang": self.languages[which]})
        names = np.array(self.languages, object)[share.argmax(axis=1)]
        return pd.DataFrame(
            {
                "lang_pred": np.where(total > 0, names, UNKNOWN),
                "score": share.max(axis=1) / np.maximum(total, 1),
                "spans": spans,
            }
        )


def learned_languages(
    labelled: DataFrame, label_col: str, sample_by: str, text_col: str = "text", sample_texts: int = 5000
) -> LanguageModel:
    """A model of every label, from about ``sample_texts`` whole texts of each.

    Which texts those are depends on a hash of the column ``sample_by``.  Rows
    without text or label are not used.  The model has a fixed size per
    language, and comes to the driver.
    """
    usable = labelled.select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"), F.xxhash64(sample_by).alias("draw")
    ).where("label IS NOT NULL AND text IS NOT NULL")
    share = F.least(F.lit(1.0), F.lit(float(sample_texts)) / F.count("*")).alias("share")
    shares = usable.groupBy("label").agg(share)
    # One row per language, so that no text is shuffled to find its share.
    sample = usable.join(F.broadcast(shares), "label").where(F.pmod("draw", F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                for texts in grouped(rows["text"]):
                    letters = Letters(texts)
                    seen = np.concatenate([letters.classes, letters.scripts.astype(np.uint32) + CLASSES])
                    classes, n = np.unique(seen, return_counts=True)
                    yield pd.DataFrame({"label": label, "class": classes.astype(np.int32), "n": n})

    counts = sample.select("label", "text").mapInPandas(counted, "label string, class int, n long")
    return LanguageModel(counts.groupBy("label", "class").agg(F.sum("n").alias("n")).toPandas())


def document_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", change_penalty: float = 12.0
) -> DataFrame:
    """Every document as ``doc`` with its language, in whole texts.

    ``lang_pred`` is the language of most letters, ``score`` their share of all
    letters and ``spans`` the stretches of one language (``start`` and ``end`` in
    characters).  A missing text or one without letters is ``und`` with score 0
    and no spans.  Repeated rows stay; no documents give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def described(texts: pd.Series) -> pd.DataFrame:
        parts = [shared.value.described(group, change_penalty) for group in grouped(texts)]
        return pd.concat(parts, ignore_index=True)

    found = described(whole(F.col(text_col))).alias("found")
    return docs.select(F.struct("*").alias("doc"), found).select("doc", "found.*")
