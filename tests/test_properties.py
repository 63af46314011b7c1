"""Laws that hold for any input, checked on generated rows (made up by Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import clean, sanitize
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.names import clean_names, insertable_names, new_names, orphan_names, stored_names
from ledgerline.operators.quality import blank_name_rejects
from ledgerline.operators.segments import customers, leads
from ledgerline.schemas import CLIENTS, ESTIMATES, INVOICES, raw_extract_schema

# Text drawn from characters the cleaning rules care about, plus ordinary letters.
ALPHABET = "aAbé \t\n\r\x00'\"\\%_;\u00a0\u3000\u2028NnAaUuLl/#"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8), st.sampled_from(["NA", "null", "", "#N/A", "N/A"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=30))
def test_cleaning_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(
        F.col("x"),
        sanitize("x").alias("s"),
        sanitize(sanitize("x")).alias("ss"),
        clean("x").alias("c"),
        clean(clean("x")).alias("cc"),
    ).collect()
    for r in rows:
        assert r.s == r.ss and r.c == r.cc
        assert (r.x is None) == (r.s is None)
        if r.x is not None:
            assert len(r.s) == len(r.x)


@SETTINGS
@given(names=st.lists(texts, min_size=1, max_size=30))
def test_blank_rejects_and_named_rows_partition_the_input(spark, names):
    rows = [(i, "estimates/2025/2025-7.csv", str(i), n, None, None, None, None, None, None) for i, n in enumerate(names)]
    raw = spark.createDataFrame(rows, raw_extract_schema("estimate"))
    rejected = {r.row_pos for r in blank_name_rejects(raw, "estimate", "estimate_extract").collect()}
    named = {r.row_pos for r in raw.filter(clean(F.when(~F.col("client_name").isin("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"), F.col("client_name"))) != "").collect()}
    assert rejected.isdisjoint(named)
    assert rejected | named == set(range(len(names)))


names_st = st.lists(st.sampled_from(["Ann", "ANN", "Bo", " Bo", "Cy", "Zed", "", None, "NA"]), max_size=12)


@SETTINGS
@given(stored=names_st, exported=names_st, batch=names_st)
def test_orphans_and_insertable_partition_new_names(spark, stored, exported, batch):
    stored_df = spark.createDataFrame([(n,) for n in stored], "full_name string")
    export_df = spark.createDataFrame([(n,) for n in exported], "full_name string")
    batch_df = spark.createDataFrame([(n,) for n in batch], "client_name string")
    export_names = clean_names(export_df, "full_name")
    new = {r.full_name for r in new_names(clean_names(batch_df, "client_name"), stored_names(stored_df)).collect()}
    newdf = spark.createDataFrame([(n,) for n in sorted(new)], "full_name string")
    orphans = {r.full_name for r in orphan_names(newdf, export_names).collect()}
    insertable = {r.full_name for r in insertable_names(newdf, export_names).collect()}
    assert orphans.isdisjoint(insertable) and orphans | insertable == new


@SETTINGS
@given(clients=names_st, est=names_st, inv=names_st)
def test_customers_and_leads_share_no_name(spark, clients, est, inv):
    c = spark.createDataFrame([(n,) + (None,) * 14 for n in clients], CLIENTS)
    e = spark.createDataFrame([("e", n) + (None,) * 7 for n in est], ESTIMATES)
    i = spark.createDataFrame([("i", n) + (None,) * 8 for n in inv], INVOICES)
    cust = {r.full_name for r in customers(c, i).collect()}
    lead = {r.full_name for r in leads(c, e, i).collect()}
    assert cust.isdisjoint(lead)
    assert None not in cust and None not in lead


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["Ann", "Bo", None]), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=25))
def test_survivors_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame([(i, n, v) for i, (n, v) in enumerate(rows)], "row_pos long, full_name string, source_client_id long")
    one = sorted(map(tuple, keep_latest(df.coalesce(1), "full_name").collect()), key=repr)
    many = sorted(map(tuple, keep_latest(df.repartition(7), "full_name").collect()), key=repr)
    assert one == many
