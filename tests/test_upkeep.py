"""Refreshing, merging and undoing stored tables, and the versions they are published in."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import upkeep
from ledgerline.schemas import CLIENT_EXPORT, CLIENTS, ESTIMATES, INVOICES
from ledgerline.sources.store import TableStore

DAY, EARLIER = dt.date(2025, 8, 26), dt.date(2025, 7, 1)


def rows(spark, schema, *values: dict):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


@pytest.fixture()
def store(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    clients = [
        {"full_name": "Ann Lee", "source_client_id": 5, "city": "Old", "ingested_date": EARLIER},
        {"full_name": "ann  lee", "source_client_id": 9, "ingested_date": DAY},
        {"full_name": "Bo", "city": "Old", "ingested_date": DAY},
        {"full_name": "Cy", "ingested_date": DAY},
        {"full_name": None, "ingested_date": DAY},
    ]
    store.append("clients", rows(spark, CLIENTS, *clients))
    estimates = [("E1", "Ann Lee", EARLIER), ("E2", "Ann Lee", DAY), ("E3", "Bo", None), ("E4", None, DAY)]
    named = [{"estimate_number": n, "full_name": c, "ingested_date": d} for n, c, d in estimates]
    store.append("estimates", rows(spark, ESTIMATES, *named))
    store.append("invoices", rows(spark, INVOICES, {"invoice_number": "I1", "full_name": "ann  lee", "ingested_date": DAY}))
    return store


def test_refresh_takes_the_newest_record_unless_it_is_older(spark, store):
    export = rows(
        spark,
        CLIENT_EXPORT,
        {"row_pos": 1, "full_name": "Ann Lee", "source_client_id": 4, "city": "Older"},
        {"row_pos": 2, "full_name": "Bo", "source_client_id": 1, "city": "First"},
        {"row_pos": 3, "full_name": " Bo", "source_client_id": 2, "city": "New;", "phone_mobile": "N/A"},
        {"row_pos": 4, "full_name": "Cy"},
    )
    before = store.latest_version()
    got = {r.full_name: (r.city, r.source_client_id, r.changed) for r in upkeep.refresh_clients(store, export).collect()}
    assert got == {
        "Ann Lee": ("Old", 5, False),
        "ann  lee": (None, 9, False),
        "Bo": ("New", 2, True),
        "Cy": (None, None, False),
        None: (None, None, False),
    }
    changes = store.read(upkeep.CHANGES_TABLE, upkeep.CHANGES).collect()
    assert [tuple(r) for r in changes] == [("refresh clients", "clients", "changed", 1)]
    assert not upkeep.refresh_clients(store, export).where("changed").count()
    old = {r.full_name: r.city for r in store.read("clients", CLIENTS, version=before).collect()}
    assert old["Bo"] == "Old"


def test_merge_moves_documents_to_the_kept_name(store):
    got = [tuple(r) for r in upkeep.merge_duplicate_clients(store).collect()]
    assert got == [("Ann Lee", "ann  lee", 2, 0)]
    assert {r.full_name for r in store.read("clients", CLIENTS).collect()} == {"ann  lee", "Bo", "Cy", None}
    docs = sorted((r.estimate_number, r.full_name) for r in store.read("estimates", ESTIMATES).collect())
    assert docs == [("E1", "ann  lee"), ("E2", "ann  lee"), ("E3", "Bo"), ("E4", None)]
    assert [r.full_name for r in store.read("dup_name_clients", CLIENTS).collect()] == ["Ann Lee"]
    assert upkeep.merge_duplicate_clients(store).count() == 0


def test_undo_keeps_clients_that_documents_need(store):
    got = [tuple(r) for r in upkeep.undo_load(store, DAY).collect()]
    assert got == [("clients", 3, 2), ("estimates", 2, 2), ("invoices", 1, 0)]
    assert {r.full_name for r in store.read("clients", CLIENTS).collect()} == {"Ann Lee", "Bo"}
    assert [r.rows_removed for r in upkeep.undo_load(store, DAY).collect()] == [0, 0, 0]


def test_half_written_changes_are_not_seen(spark, store, monkeypatch):
    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("ledgerline.sources.store.rename_path", stopped)
        with pytest.raises(KeyboardInterrupt):
            upkeep.undo_load(store, DAY)
    reopened = TableStore(spark, store.root)
    assert reopened.latest_version() == 3
    assert (reopened.read("clients", CLIENTS).count(), reopened.read("estimates", ESTIMATES).count()) == (5, 4)
    assert reopened.read_appended("invoices", INVOICES).count() == 1


def test_a_slower_writer_builds_on_the_faster_one(spark, store, monkeypatch):
    late, seen = TableStore(spark, store.root), []
    staged = late.stage(store.read("clients", CLIENTS))

    def latest_version():
        seen.append(TableStore.latest_version(late) - (not seen))
        return seen[-1]

    monkeypatch.setattr(late, "latest_version", latest_version)
    late.commit("clients", staged)
    assert len(seen) == 2
    assert (store.read("clients", CLIENTS).count(), store.read("invoices", INVOICES).count()) == (10, 1)
