"""Records with line breaks inside of quotes, over many small blocks of a file."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import quoted_records as quoted_records_module
from ledgerline.sources.extract_files import read_client_snapshot, read_extract_files
from ledgerline.sources.quoted_records import quoted_records

PIECES = ["a", ",", "\n", "\r\n", "\r", '"', "\\", '\\"', "é", " ", "\t", "NA", "0", "\n\n", '",', ',"']


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def written(value: str | None, record_no: int) -> str:
    """A field in quotes where needed, its quotes doubled in odd records and escaped in even ones."""
    value = (value or "").replace("\\", "\\\\")
    if any(c in value for c in '",\n\r'):
        return '"' + value.replace('"', '""' if record_no % 2 else '\\"') + '"'
    return value


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_snapshot_returns_every_text(spark, scratch_dir, small_blocks, line_end):
    draw = random.Random(len(line_end))
    rows = [["".join(draw.choices(PIECES, k=draw.randint(0, 12))) or None for _ in range(3)] + [i] for i in range(1, 400)]
    rows[5][0], rows[6][0] = 'five" wide', "\n" * 700
    lines = ["Name,City,Private Notes,Vendor Client ID", *(",".join([*(written(v, i) for v in r[:3]), str(i)]) for i, r in enumerate(rows, 1))]
    with open(f"{scratch_dir}/clients.csv", "w", encoding="utf-8", newline="") as f:
        f.write(line_end.join(lines) + line_end)
    got = read_client_snapshot(spark, f"{scratch_dir}/clients.csv")
    assert got.count() == len(rows)
    back = [[r.full_name, r.city, r.private_notes, r.source_client_id] for r in got.orderBy("row_pos").collect()]
    assert back == rows
    assert [r.row_pos for r in got.orderBy("row_pos").collect()] == list(range(1, len(rows) + 1))


def test_quotes_within_plain_fields_open_nothing(spark, scratch_dir, small_blocks):
    lines = ['5" pipe,x', '"open', 'still, "', 'then",y', *['7" nail,z'] * 60, '"",""']
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    got = [r.record for r in quoted_records(spark, [f"{scratch_dir}/a.csv"]).orderBy("record_no").collect()]
    assert got[0] == '5" pipe,x' and got[-1] == '"",""' and got[-2] == '7" nail,z'
    assert "\n".join(got) == "\n".join(lines)


def test_lines_of_one_split_are_sorted_by_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(quoted_records_module, "BLOCK_LINES", 7)
    records = [f'{i},"made up\n\n""text"",\n{i}"' if i % 3 else f"{i},plain" for i in range(300)]
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(records))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = quoted_records(spark, [f"{scratch_dir}/a.csv"])
        got = found.withColumn("task", F.spark_partition_id()).where("record like '%plain'").collect()
        assert len({r.task for r in got}) > 1
        assert [r.record for r in found.orderBy("record_no").collect()] == records
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_files_with_their_own_headers(spark, scratch_dir):
    for name, text in {"a": "Name,City\nAnn,Town\n", "b": "City,Name\nVille,Bo\n", "c": "Name,City\nCy,\n"}.items():
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    got = read_client_snapshot(spark, scratch_dir).collect()
    assert {(r.full_name, r.city) for r in got} == {("Ann", "Town"), ("Bo", "Ville"), ("Cy", None)}
    assert len({r.row_pos for r in got}) == 3


def test_extract_files_split_over_tasks_keep_every_text(spark, scratch_dir, small_blocks):
    names = [f'made up "{i}"\r\nsecond line' if i % 3 else f"name {i}" for i in range(200)]
    quoted = ['"' + n.replace('"', '""') + '"' for n in names]
    with open(f"{scratch_dir}/2025-7.csv", "w", encoding="utf-8", newline="") as f:
        f.write("Invoice #\tClient Name\n" + "".join(f"{i}\t{n}\n" for i, n in enumerate(quoted)))
    rows = read_extract_files(spark, scratch_dir, "invoice").orderBy("row_pos").collect()
    assert [(r.invoice_number, r.client_name) for r in rows] == [(str(i), n) for i, n in enumerate(names)]
