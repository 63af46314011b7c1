"""Identity clusters, approximate aggregates and lead scores against exact or
brute-force answers, on rows built here and on the test tables.

Names and emails below are made up for the tests.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.identity import connected_labels
from ledgerline.operators.approx import approx_distinct_per_month, approx_quantiles_per_year, heavy_names
from ledgerline.operators.identity import identity_clusters
from ledgerline.operators.scoring import conversion_model, past_leads, score
from ledgerline.plans.defaults import AS_OF
from ledgerline.sources.tables import read_table

WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"}


def brute_force_clusters(rows):
    """Union-find over every pair of rows that share a normalized name or email."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(v):
        if v is None or v in TOKENS:
            return None
        v = v.strip(WS).lower()
        return v or None

    by_key = defaultdict(list)
    for pos, name, email in rows:
        for k in (("n", key(name)), ("e", key(email))):
            if k[1] is not None:
                by_key[k].append(pos)
    for members in by_key.values():
        for a in members:
            for b in members:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for pos in parent:
        groups[find(pos)].append(pos)
    return {pos: min(members) for members in groups.values() for pos in members}


def test_identity_clusters_small(spark):
    rows = [
        (0, "Ann", "a@x.example"),
        (1, " ann ", None),
        (2, "Bo", "A@X.EXAMPLE"),
        (3, "Cy", "c@x.example"),
        (4, "Dee", "c@x.example"),
        (5, None, None),
        (6, "", ""),
        (7, "NA", "NA"),
        (8, "Eve", "e@x.example"),
        (9, "eve", "f@x.example"),
        (10, "Fay", "f@x.example"),
    ]
    df = spark.createDataFrame(rows, "row_pos long, full_name string, email_address string")
    got = {r.row_pos: r.cluster_id for r in identity_clusters(df).collect()}
    assert got == brute_force_clusters(rows)
    assert got[2] == 0 and got[10] == 8 and got[7] == 7


def test_identity_clusters_on_the_export(spark, sf0001):
    export = read_table(spark, sf0001, "client_export")
    rows = [tuple(r) for r in export.select("row_pos", "full_name", "email_address").collect()]
    got = {r.row_pos: r.cluster_id for r in identity_clusters(export).collect()}
    assert got == brute_force_clusters(rows)


def test_approx_distinct_within_five_percent(spark, sf001):
    estimates = read_table(spark, sf001, "estimates")
    approx = {r.month: r.distinct_clients for r in approx_distinct_per_month(estimates).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT strftime(date_issued, '%Y-%m'), count(DISTINCT full_name) FROM '{sf001}/estimates.parquet' "
            "WHERE date_issued IS NOT NULL AND full_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    invoices = read_table(spark, sf001, "invoices")
    got = {r.year: r for r in approx_quantiles_per_year(invoices).collect()}
    values = defaultdict(list)
    for year, total in duckdb.sql(
        f"SELECT year(date_issued), CAST(total AS DOUBLE) FROM '{sf001}/invoices.parquet' "
        "WHERE total IS NOT NULL AND date_issued IS NOT NULL"
    ).fetchall():
        values[year].append(total)
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[year], name)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (year, name, v)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def _clean(v):
    if v is None or v in TOKENS:
        return None
    v = "".join(" " if c in "\x00\n\r\t'\"\\%_;" else c for c in v).strip(WS)
    return v


def test_heavy_clients_are_counted_exactly(spark, sf001):
    extract = read_table(spark, sf001, "estimate_extract")
    names = [_clean(r[0]) for r in extract.select("client_name").collect()]
    want = {n: float(c) for n, c in Counter(n for n in names if n).items() if c / len(names) >= 0.01}
    got = {r.full_name: r.approx_rows for r in heavy_names(extract, 0.01).collect()}
    assert got == want


def test_heavy_clients_hot_key_rows(spark):
    rows = [("Hot",)] * 400 + [(f"c{i}",) for i in range(600)] + [(None,)] * 50 + [("  ",)] * 50
    df = spark.createDataFrame(rows, "client_name string").repartition(7)
    got = {r.full_name: r.approx_rows for r in heavy_names(df).collect()}
    assert got == {"Hot": 400.0}


def test_lead_scores_beat_chance_on_held_out_clients(spark, sf001):
    tables = sf001
    clients = read_table(spark, tables, "client_store")
    estimates = read_table(spark, tables, "estimates")
    invoices = read_table(spark, tables, "invoices")
    profiles = past_leads(clients, estimates, invoices, AS_OF)
    bucket = F.abs(F.hash("full_name")) % 5
    train, test = profiles.filter(bucket != 0), profiles.filter(bucket == 0)
    scored = score(conversion_model().fit(train), test).select("label", "conversion_score").collect()
    pos = [r.conversion_score for r in scored if r.label == 1.0]
    neg = [r.conversion_score for r in scored if r.label == 0.0]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    # The test tables carry only a weak signal (invoiced clients have more
    # estimates); the model must still rank held-out clients better than chance.
    assert auc > 0.54
    assert all(0.0 <= r.conversion_score <= 1.0 for r in scored)


def test_long_chain_of_shared_keys_is_one_cluster(spark):
    n = 300
    pairs = [(0, n)] + [(k, k - 1) for k in range(n, 1, -1)]
    links = spark.createDataFrame([(x, f"{a}-{b}") for a, b in pairs for x in (a, b)], "id long, key string")
    labels = connected_labels(links.select("id"), links)
    assert {tuple(r) for r in labels.collect()} == {(x, 0) for x in range(n + 1)}


def test_links_are_not_broadcast(spark):
    links = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c")], "id long, key string")
    labels = connected_labels(links.select("id"), links)
    assert "Broadcast" not in labels._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in labels.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4)}
