"""Misspelt names and source estimates against brute force, with hand-written rows."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.operators.quotes import source_estimates
from ledgerline.operators.similar_names import close_names, suggested_names


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_comparing_all_pairs(spark):
    draw = random.Random(2)
    alphabet = "abé\U0001f600 "
    names = {"".join(draw.choices(alphabet, k=draw.randint(1, 9))) for _ in range(400)}
    searched, known = sorted(names)[::2], sorted(names)[1::3] + ["a", "é", "ab"]
    frames = [spark.createDataFrame([(n,) for n in side], "folded string") for side in (searched, known)]
    for most in (1, 2):
        want = {(a, b, d) for a in searched for b in known if (d := edit_distance(a, b)) <= most}
        got = [tuple(r) for r in close_names(*frames, most).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_names_with_a_common_ending_are_compared_by_several_tasks(spark):
    names = [spark.range(60).selectExpr(f"concat({start} + id * 7919, ' property management') AS folded") for start in (100000, 100001)]
    pairs = close_names(*names)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    texts = [[r.folded for r in n.collect()] for n in names]
    want = {(a, b, d) for a in texts[0] for b in texts[1] if (d := edit_distance(a, b)) <= 2}
    assert {tuple(r) for r in pairs.collect()} == want


def test_suggestions_ignore_case_and_spacing(spark):
    unknown = spark.createDataFrame([("jon  SMITH", 3), ("Zoe", 1), ("X", 2)], "full_name string, document_rows int")
    stored = spark.createDataFrame([("John Smith",), ("John smith",), ("Joan Smithe",), (" ",), (None,), ("Al",)], "full_name string")
    got = {tuple(r) for r in suggested_names(unknown, stored).collect()}
    assert got == {
        ("jon  SMITH", "John Smith", 1, 3),
        ("jon  SMITH", "John smith", 1, 3),
        ("jon  SMITH", "Joan Smithe", 2, 3),
        ("X", "Al", 2, 2),
    }


def test_source_estimates(spark):
    def day(n: int) -> dt.date:
        return dt.date(2025, 1, n)

    estimates = [("E1", "A", day(1)), ("E2", "A", day(5)), ("E10", "A", day(5)), (None, "A", day(5))]
    estimates += [(None, "B", day(3)), ("E4", None, day(1)), ("E5", "B", None)]
    invoices = [("I1", "A", day(5)), ("I2", "A", day(4)), ("I3", "A", day(9)), ("I3", "A", day(9)), ("I4", "B", day(2))]
    invoices += [("I5", "B", day(4)), ("I6", None, day(4)), ("I7", "A", None)]
    got = source_estimates(
        spark.createDataFrame(invoices, "invoice_number string, full_name string, date_issued date"),
        spark.createDataFrame(estimates, "estimate_number string, full_name string, date_issued date"),
    )
    assert sorted(((r.invoice_number, *r[3:]) for r in got.collect()), key=str) == [
        ("I1", "E2", day(5), 0),
        ("I2", "E1", day(1), 3),
        ("I3", "E2", day(5), 4),
        ("I3", "E2", day(5), 4),
        ("I4", None, None, None),
        ("I5", None, day(3), 1),
        ("I6", None, None, None),
        ("I7", None, None, None),
    ]
