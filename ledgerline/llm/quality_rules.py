"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps what was measured
and one bit per failed rule, so a new policy, or the question what a policy
would keep without one of its rules, needs no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import whole, without_white_space, words_of

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named rule: a condition on the measurements that a bad document meets."""

    name: str
    fails: str


# A rule's place in the list is its bit; append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("duplicate_lines", "n_lines >= 10 and 10 * n_dup_lines > 3 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document when it fails any of them."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        names = [r.name for r in rules]
        return sum(1 << names.index(name) for name in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_windows"))
WEB_POLICY = Policy("web-1", tuple(r.name for r in RULES))


def rule_ledger(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measurements and failure bits of every document.

    Returns ``doc`` (the whole input row), the measurements and
    ``failed_rules`` (bit i set: rule i failed).  A null or empty text has no
    words and no lines.  Repeated rows stay; columns of the input may have any
    name, since they are kept inside ``doc``.
    """
    text = F.col("text")
    spread = docs.select(F.struct("*").alias("doc"), whole(F.col(text_col)).alias("text"))
    measured = (
        spread.select(
            "doc",
            words_of(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"),
            F.char_length(without_white_space(text)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines")))
    )
    measured = _with_repeat_words(measured)
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(0).cast("long") for i, r in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    # A generated row keeps later filters above the measuring; pushed below,
    # they would repeat it for every word.
    return measured.select("doc", F.inline(F.array(F.struct(*names, failed.alias("failed_rules")))))


def _with_repeat_words(measured: DataFrame) -> DataFrame:
    """Add the number of words inside three-word windows that occur twice or more.

    Windows are hashed and sorted with their position in the low bits, so equal
    windows become neighbours: the work is near linear in the text's length.
    A text whose windows all differ, as most do, needs no sorting.
    """

    def position(key: Column) -> Column:
        return key.bitwiseAND(F.col("low_bits")).cast("int")

    def same(key: Column, other: Column) -> Column:
        return (key.bitwiseOR(F.col("low_bits")) == other.bitwiseOR(F.col("low_bits"))) & (
            F.get("windows", position(key)) == F.get("windows", position(other))
        )

    return (
        measured.withColumn(
            "windows",
            F.transform(
                F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
            ),
        )
        .withColumn("low_bits", F.expr("shiftleft(1L, length(bin(size(words)))) - 1L"))
        .withColumn(
            "keys",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(
                    F.transform(
                        "windows",
                        lambda h, i: h.bitwiseAND(F.bitwise_not(F.col("low_bits"))).bitwiseOR(i.cast("long")),
                    )
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
        .withColumn(
            "repeats",
            F.sort_array(
                F.transform(
                    F.filter("keys", lambda k, i: same(k, F.get("keys", i - 1)) | same(k, F.get("keys", i + 1))),
                    position,
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.aggregate(
                F.transform(
                    "repeats", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - p, F.lit(3)))
                ),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )
    )


def passes(policy: Policy, failed: Column | None = None) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    failed = F.col("failed_rules") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy.mask()).cast("long")) == 0


def good_documents(docs: DataFrame, policy: Policy = WEB_POLICY, text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    return rule_ledger(docs, text_col).where(passes(policy)).select("doc.*")


def rule_ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents failing it, and those it alone rejects.

    The ledger is first counted by its failure bits (at most one row per
    combination of rules), so no further pass over documents is needed.
    """
    mask = F.lit(policy.mask()).cast("long")
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n_docs"))
    names = [r.name for r in RULES]
    each = F.array(
        *(F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit")) for n in policy.rules)
    )
    return (
        counts.select("bits", "n_docs", F.explode(each).alias("of"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("of.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("of.bit")) != 0, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("n_docs")).otherwise(0)).alias("n_rejected_by_it_alone"),
        )
    )
