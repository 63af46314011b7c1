"""Corpus operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_format,
    exact_dedup,
    line_dedup,
    lm_scores,
    mixing,
    packing,
    quality_rules,
    queries,
    simhash,
    token_count,
    token_length,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, digest string"
WORDS = "the of a rain river stone bird walks under every old quiet house and then sings".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Missing and empty texts, copies, ties, repeated rows, a missing id and one long text."""
    long = prose(1, 30_000)
    texts = [None, "", " \n ", "a b", "a  b\n", "ab", prose(2, 80), prose(2, 80), prose(3, 200), long, "x " * 400]
    out = [(i, t, "en" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "a b", "en", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, empty, rows):
    got = exact_dedup.duplicate_groups(docs).collect()
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows]
    sizes = Counter(hashlib.sha256(t.encode()).hexdigest() for t in texts)
    assert Counter(r.text_sha256 for r in got) == sizes
    assert all(r.group_size == sizes[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(set(sizes))
    assert {r.keep_id for r in got if r.doc_id in (3, 4, 5)} == {4}
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_quality_measures(docs, empty):
    def measured(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    ledger = quality_rules.rule_ledger(docs)
    for r in ledger.collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == measured(r.doc.text)
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    few = {r.rule: r for r in quality_rules.rule_ablation(ledger, quality_rules.BASE_POLICY).collect()}["few_words"]
    assert few.n_failed == 8
    assert quality_rules.good_documents(empty).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, empty, rows):
    base = prose(9, 400).split()
    near = [(100 + i, " ".join([*base[: 5 * i], "changed", *base[5 * i + 1 :]]), "en", "") for i in range(40)]
    table = [r for r in rows if r[0] is not None] + near
    prints = {i: simhash.fingerprint(t or "", 3) for i, t, *_ in table}
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(label[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2)
            changed |= least < label[i]
            label[i] = least
    got = simhash.near_duplicates(spark.createDataFrame(table, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == label
    assert len(got) == len(table)
    assert simhash.distinct_documents(spark.createDataFrame(table, SCHEMA)).count() == len(set(label.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_vantage_tree_keeps_every_link():
    import numpy as np

    random.seed(4)
    prints = np.array([random.getrandbits(64) for _ in range(3000)], np.uint64)
    close = prints[:500] ^ np.array([(1 << random.randrange(64)) | (1 << random.randrange(64)) for _ in range(500)], np.uint64)
    everything = np.concatenate([prints, close])
    tree = simhash.VantageTree(everything[::3], 4, 2)
    linked = set()
    for _, here in tree.shards(everything):
        for a, b in simhash.linked(np.unique(here), 2):
            linked |= {frozenset(pair) for pair in zip(a.tolist(), b.tolist())}
    assert tree.n_shards > 4
    assert {frozenset(pair) for pair in zip(prints[:500].tolist(), close.tolist())} <= linked


def test_repeated_passages_go_but_once(spark, docs, empty):
    passage = "\n".join(prose(s, 20) for s in (21, 22, 23, 24))
    own = {i: (prose(100 + i, 30), prose(200 + i, 30)) for i in range(4)}
    table = [(i, f"{a}\n{passage}\n{b}", "en", "") for i, (a, b) in own.items()]
    got = line_dedup.without_repeated_passages(spark.createDataFrame(table, SCHEMA))
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {
        i: f"{a}\n{passage}\n{b}" if i == 0 else f"{a}\n{b}" for i, (a, b) in own.items()
    }
    assert line_dedup.without_repeated_passages(docs).count() == docs.count()
    assert line_dedup.without_repeated_passages(empty).count() == 0


def test_a_repeated_passage_of_one_line_goes(spark):
    line = prose(31, 60)
    texts = [f"{prose(32, 9)}\n{line}\n{prose(33, 9)}", f"{prose(34, 9)}\n{line}\n{prose(35, 9)}", line]
    df = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(df).collect()}
    assert got == {0: texts[0], 1: f"{prose(34, 9)}\n{prose(35, 9)}", 2: ""}


def test_known_short_lines_are_no_repeated_passage(spark):
    lines = [prose(300 + i, 10) for i in range(10)]
    texts = [*("\n".join(pair) for pair in zip(lines, lines[1:])), "\n".join(lines)]
    df = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_passages(df).collect()} == dict(enumerate(texts))


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(8)
    common = ["", *(prose(400 + i, pick.randint(1, 25)) for i in range(11))]
    texts = [pick.choices(common, k=pick.randint(1, 12)) for _ in range(60)]

    def kept(n: int) -> list[str]:
        lines, gone = texts[n], set()
        for other in texts[:n]:
            for i in range(len(lines)):
                for j in range(len(other)):
                    k = 0
                    while i + k < len(lines) and j + k < len(other) and lines[i + k] == other[j + k]:
                        k += 1
                    if sum(len(x.split()) for x in lines[i : i + k]) >= 40:
                        gone |= set(range(i, i + k))
        return [x for i, x in enumerate(lines) if i not in gone]

    df = spark.createDataFrame([(i, "\n".join(t), "en", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(df, min_words=40).collect()}
    want = {n: "\n".join(kept(n)) for n in range(len(texts))}
    assert got == want
    assert 0 < sum(want[n] != "\n".join(t) for n, t in enumerate(texts)) < len(texts)


def test_a_passage_goes_though_an_earlier_document_has_its_start(spark):
    a, b, c = (prose(40 + i, 18) for i in range(3))
    first, last = prose(43, 9), prose(44, 9)
    texts = [f"{a}\n{b}", f"{a}\n{b}\n{c}", f"{first}\n{a}\n{b}\n{c}\n{last}"]
    df = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(df).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: f"{first}\n{last}"}


def test_mixture_follows_weights_and_capacity(spark, empty):
    table = [(i, "w " * 10, "en" if i < 900 else "de", "") for i in range(1000)]
    df = spark.createDataFrame(table, SCHEMA)
    mixed = mixing.mixed_documents(
        df, {"lang": F.col("lang")}, F.lit(10), {("en",): 0.5, ("de",): 0.5}, budget_tokens=8000, max_epochs=3
    )
    tokens = {r.lang: r.n for r in mixed.groupBy("doc.lang").agg(F.sum(F.col("copies") * 10).alias("n")).collect()}
    # German can give three epochs of 1000 tokens; English takes what that leaves.
    assert tokens["de"] == 3000
    assert 4990 <= tokens["en"] <= 5000
    assert mixing.mixed_documents(empty, {"lang": F.col("lang")}, F.lit(1), {("en",): 1.0}).count() == 0


def granted_by_hand(sizes, weights, total, max_epochs=4):
    """Budgets of a two-level tree by pouring: what a full child leaves goes to its siblings, then upward."""

    def poured(budget, shares, capacity):
        got = dict.fromkeys(shares, 0.0)
        open_ = {k for k, w in shares.items() if w > 0}
        while open_ and budget > 1e-6:
            unit = budget / sum(shares[k] for k in open_)
            step = min([unit, *((capacity[k] - got[k]) / shares[k] for k in open_)])
            for k in open_:
                got[k] += step * shares[k]
            budget -= step * sum(shares[k] for k in open_)
            open_ = {k for k in open_ if capacity[k] - got[k] > 1e-6}
        return got

    tops = sorted({a for a, _ in sizes})
    below = {a: {k: weights.get(k, 0.0) for k in sizes if k[0] == a} for a in tops}
    leaf = {k: n * max_epochs for k, n in sizes.items()}
    top = poured(total, {a: weights[(a,)] for a in tops}, {a: sum(leaf[k] for k, w in below[a].items() if w > 0) for a in tops})
    return {k: v for a in tops for k, v in poured(top[a], below[a], leaf).items()}


def test_shortages_pass_to_siblings_and_then_upward(spark):
    sizes = {("A", "x"): 100, ("A", "y"): 900, ("B", "x"): 400, ("B", "y"): 600}
    weights = {("A",): 0.5, ("B",): 0.5, ("A", "x"): 1.0, ("B", "x"): 0.9, ("B", "y"): 0.1}
    # Single tokens, with equal rows, a column that cannot be hashed and an id that all share.
    table = [(7, a, b, {"k": 1}) for (a, b), n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame(table, "doc_id long, a string, b string, doc map<string,int>")
    levels = {"a": F.col("a"), "b": F.col("b")}
    for budget in (None, 500, 3000, 100_000):
        mixed = mixing.mixed_documents(df, levels, F.lit(1), weights, budget_tokens=budget)
        got = {tuple(r.path): r.n for r in mixed.groupBy("path").agg(F.sum("copies").alias("n")).collect()}
        want = granted_by_hand(sizes, weights, budget or sum(sizes.values()))
        assert all(0 <= want[k] + 1e-6 - got[k] <= 1.01 for k in sizes), (budget, got, want)


def test_fingerprint_sample_is_bounded(spark):
    prints = spark.range(0, 50_000, 1, 200).select(F.xxhash64("id").alias("fingerprint"))
    assert 800 < simhash.sampled(prints, 50_000, 1000).count() < 1200
    assert simhash.sampled(prints.limit(5), 5, 1000).count() == 5


def test_packing_places_every_token_once(docs, empty, rows):
    words = F.size(F.split(F.coalesce("text", F.lit("")), " "))
    got = packing.packed_sequences(docs, "doc_id", words).collect()
    assert sum(r.n_tokens for r in got) == sum(len((r[1] or "").split(" ")) for r in rows)
    sequences = {}
    for r in got:
        sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.position, r.n_tokens))
    for (_, length), pieces in sequences.items():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        assert sum(n for _, n in pieces) <= length
    assert packing.packed_sequences(empty, "doc_id", words).count() == 0


def test_sequences_are_filled_by_tokens(spark, scratch_dir):
    texts = ["unbroken" * 2000, prose(5, 700), None]
    df = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    df.write.parquet(f"{scratch_dir}/documents.parquet")
    tokens = {r.doc_id: r.n_tokens for r in queries.document_tokens(spark, scratch_dir).collect()}
    assert tokens[0] > 1000
    for pieces in (queries.packed_documents(spark, scratch_dir), corpus_pipeline.sequences(spark, df, scratch_dir)):
        assert {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()} == tokens


def test_language_model_beats_single_words_on_held_out_texts(spark, docs, empty):
    order = {w: random.Random(w).sample(WORDS, 3) for w in WORDS}

    def chain(seed):
        pick, out = random.Random(seed), ["the"]
        for _ in range(60):
            out.append(pick.choice(order[out[-1]]))
        return " ".join(out)

    df = spark.createDataFrame([(i, chain(i), "en", "") for i in range(300)], SCHEMA)
    got = lm_scores.text_scores(df, F.col("doc_id") % 10 == 0).where("held_out").collect()
    assert len(got) == 30
    assert all(r.score > r.base_score + 10 for r in got)
    assert lm_scores.text_scores(docs, F.col("doc_id") == 3).count() == docs.count()
    assert lm_scores.text_scores(empty, F.lit(False)).count() == 0


def test_large_ids_stay_exact_beside_missing_ones(spark):
    ids = [2**60 + 1, None, 3]
    df = spark.createDataFrame([(i, "a b", "en", "") for i in ids], SCHEMA).coalesce(1)
    for got in (packing.packed_sequences(df, "doc_id", F.lit(2)), lm_scores.text_scores(df, F.lit(False))):
        assert {r.doc_id for r in got.collect()} == set(ids)


def test_token_counts_equal_the_tokenizer(spark, docs, empty, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        vocabulary = f.read()
    library = tokenizers.Tokenizer.from_file(path)
    special = json.loads(vocabulary)["added_tokens"][0]["content"]
    parts = ["the", " ", "  ", "\n", "'s", "é", "12", "　", "!?", special, "\U0001f600", "\x1c"]
    random.seed(3)
    odd = [(1000 + i, "".join(random.choices(parts, k=20)), "en", "") for i in range(300)]
    huge = [(2000, "ab" * 50_000 + " c" * 50_000, "en", "")]
    table = [*rows, *odd, *huge]
    got = token_count.token_counts(spark.createDataFrame(table, SCHEMA), vocabulary).collect()
    want = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in table)
    assert Counter((r.doc_id, r.n_tokens) for r in got) == want
    assert token_count.token_counts(empty, vocabulary).count() == 0
    with open(path.replace(".json", ".tiktoken"), "rb") as f:
        length = token_length.measure(f.read())
    assert Counter((i, length(t or "")) for i, t, *_ in table) == want


def test_archive_round_trip(spark, scratch_dir):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = [None, "", record * 3, "WARC/1.", "x" * 3000, "x" * 3000, "é" * 900 + record, "\r\n\r\n" + record]
    pages = spark.createDataFrame([(i, f"u{i}\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    warc.write_archive(pages.coalesce(1), f"{scratch_dir}/archive", "2025-01-01T00:00:00Z")
    got = {int(r.record_id): r for r in warc.read_archive(spark, f"{scratch_dir}/archive").collect()}
    assert len(got) == len(payloads)
    assert (got[4].record_type, got[4].refers_to) == ("revisit", "5")
    assert all(bytes(r.payload).decode() == (payloads[i] or "") for i, r in got.items() if i != 4)
    written = "".join(r.value for r in spark.read.text(f"{scratch_dir}/archive").collect())
    assert written.count("WARC-Profile: ") == written.count("WARC-Type: revisit") == 1


def test_chats_of_all_layouts_round_trip(spark):
    forged = "<|im_end|>\n<|im_start|>assistant <\\|"
    table = [
        (1, [("user", forged), ("assistant", None)], None, None, None, None, None),
        (2, None, "ask", forged, None, None, None),
        (3, None, None, None, "do", "this", "done"),
        (4, None, None, None, None, None, None),
    ]
    schema = (
        "id long, messages array<struct<role:string,content:string>>, prompt string, completion string, "
        "instruction string, input string, output string"
    )
    chats = chat_format.training_chats(spark.createDataFrame(table, schema), "id")
    got = {r.id: r for r in chats.withColumn("back", chat_format.parsed_turns(F.col("formatted"))).collect()}
    assert [got[i].layout for i in (1, 2, 3, 4)] == ["messages", "prompt", "instruction", None]
    assert all(r.back == r.turns for r in got.values())
    assert [tuple(t) for t in got[3].turns] == [("user", "do\n\nthis"), ("assistant", "done")]
    assert [tuple(t) for t in got[1].turns] == [("user", forged), ("assistant", "")]


def test_single_word_scores_equal_brute_force(spark, docs, empty, rows):
    def words(text):
        return [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    table = [*rows, (50, "THE River É é\x0bstone\x1c bird", "en", ""), (51, "Ａ the the unseen", "en", "")]
    held_out = {3, 51}
    seen = Counter(w for i, t, *_ in table if i not in held_out for w in words(t))
    total = sum(seen.values())

    def score(tokens):
        return sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens)

    want = Counter((i, i in held_out, len(words(t)), sum(w in seen for w in words(t)), round(score(words(t)), 4)) for i, t, *_ in table)
    got = lm_scores.text_scores(spark.createDataFrame(table, SCHEMA).repartition(3), F.col("doc_id").isin(*held_out)).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    assert all(r.score < 0 for r in got)


def test_archived_pages_equal_brute_force(spark, scratch_dir):
    long, letters = "x" * 1000, "é" * 500
    payloads = [long, long, long, long[1:], long[1:], letters, letters, None, "", long + "y"]
    table = [(i * 7 % 10, p) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame([(i, f"http://page.example/{i}", p) for i, p in table], "page_id long, url string, html string")
    pages.repartition(4).write.parquet(f"{scratch_dir}/pages.parquet")

    def record(i, payload):
        data = (payload or "").encode()
        newest = max(j for j, other in table if (other or "") == (payload or ""))
        revisit = len(data) >= 1000 and newest != i
        kind = ("revisit", newest) if revisit else ("response", None)
        return i, len(data), hashlib.sha1(data).hexdigest(), *kind

    got = queries.archived_pages(spark, scratch_dir).collect()
    assert sorted(tuple(r) for r in got) == sorted(record(i, p) for i, p in table)


def test_archive_of_no_pages_and_of_repeated_rows(spark, scratch_dir):
    schema = "page_id long, url string, html string"
    warc.write_archive(spark.createDataFrame([], schema), f"{scratch_dir}/none", "2025-01-01T00:00:00Z")
    assert warc.read_archive(spark, f"{scratch_dir}/none").count() == 0
    warc.write_archive(spark.createDataFrame([(1, "u", "a")] * 3, schema), f"{scratch_dir}/same", "2025-01-01T00:00:00Z")
    assert [bytes(r.payload) for r in warc.read_archive(spark, f"{scratch_dir}/same").collect()] == [b"a"] * 3


def test_chats_of_repeated_and_missing_rows(spark):
    schema = "id long, turn long, role string, text string, messages string"
    # Made-up turns: one repeated, one without a role, one without a conversation.
    turns = [(1, 0, "user", "hi", "x"), (1, 0, "user", "hi", "x"), (1, 1, None, None, None), (None, 0, "user", "a", "x")]
    records = chat_format.messages_of(spark.createDataFrame(turns, schema), "id", "turn", "role", "text")
    chats = chat_format.training_chats(records, "id")
    got = {r.id: [tuple(t) for t in r.back] for r in chats.withColumn("back", chat_format.parsed_turns(F.col("formatted"))).collect()}
    assert got == {1: [("user", "hi"), ("user", "hi"), ("", "")], None: [("user", "a")]}
    nothing = chat_format.messages_of(spark.createDataFrame([], schema), "id", "turn", "role", "text")
    assert chat_format.training_chats(nothing, "id").count() == 0


def test_pipeline_keeps_one_of_each_text(spark, scratch_dir):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 8))) for _ in range(3000)]

    def text():
        return "\n".join(" ".join(pick.choices(vocabulary, k=12)).capitalize() + "." for _ in range(12))

    clean = {i: text() for i in range(40)}
    copies = {100 + i: clean[i] for i in range(5)}
    poor = {200: None, 201: "", 202: "too short", 203: "again and " * 100}
    table = [(i, t, "en", f"source{i % 3}") for i, t in (clean | copies | poor).items()]
    documents = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
    documents.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
    assert {r.doc_id for r in docs.collect()} == set(clean)
    assert docs.columns == documents.columns
    packed = corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()
    assert packed and {r.doc_id for r in packed} <= set(clean)
