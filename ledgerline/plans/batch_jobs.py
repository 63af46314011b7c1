"""Jobs that reconcile one month's batch with the client export and stored clients.

The batch of a month is the rows of its estimate (and invoice) file.  These
jobs answer what the monthly load would do with it before it runs: which
names are new, which can be created from the export, which are orphans or
case variants, and which checks the batch fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_name, is_blank, null_tokens
from ledgerline.operators.conform import conform_extract
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.names import (
    case_mismatches,
    clean_names,
    file_rows,
    first_created_dates,
    insertable_names,
    month_file,
    new_names,
    orphan_names,
    stored_names,
)
from ledgerline.plans import duckdb_sql as S
from ledgerline.plans.defaults import MONTH_LOAD_MONTH, MONTH_LOAD_YEAR
from ledgerline.schemas import number_column
from ledgerline.sources.tables import (
    CLIENT_EXPORT,
    CLIENT_STORE,
    extract_table,
    read_table,
    stored_table,
)


def month_batch(spark: SparkSession, tables: str, kind: str = "estimate") -> DataFrame:
    return file_rows(read_table(spark, tables, extract_table(kind)), month_file(kind, MONTH_LOAD_YEAR, MONTH_LOAD_MONTH))


def _sets(spark: SparkSession, tables: str):
    batch = month_batch(spark, tables)
    stored = stored_names(read_table(spark, tables, CLIENT_STORE))
    exported = clean_names(read_table(spark, tables, CLIENT_EXPORT), "full_name")
    new = new_names(clean_names(batch, "client_name"), stored)
    return batch, stored, exported, new


def new_estimate_names(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct names of the month's estimates that are not stored clients."""
    return _sets(spark, tables)[3]


def orphan_names_job(spark: SparkSession, tables: str) -> DataFrame:
    """New batch names that the client export lacks."""
    _, _, exported, new = _sets(spark, tables)
    return orphan_names(new, exported)


def insertable_names_job(spark: SparkSession, tables: str) -> DataFrame:
    """New batch names that the client export holds: clients to insert."""
    _, _, exported, new = _sets(spark, tables)
    return insertable_names(new, exported)


def case_mismatched_names(spark: SparkSession, tables: str) -> DataFrame:
    """New batch names equal to a stored or exported name only when case is ignored."""
    _, stored, exported, new = _sets(spark, tables)
    return case_mismatches(new, stored.unionByName(exported).distinct(), strict=True)


def new_client_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every export record whose cleaned name is new in the batch."""
    _, _, _, new = _sets(spark, tables)
    export = read_table(spark, tables, CLIENT_EXPORT).select(
        "row_pos", clean_name(F.col("full_name")).alias("full_name"), "source_client_id"
    )
    return export.join(new, "full_name", "left_semi").select("row_pos", "full_name", "source_client_id")


def orphan_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Batch rows whose new name is not in the export, so no client can be made."""
    batch, _, exported, new = _sets(spark, tables)
    orphans = orphan_names(new, exported)
    rows = batch.select("row_pos", "estimate_number", clean_name(F.col("client_name")).alias("full_name"))
    return rows.join(orphans, "full_name", "left_semi").select("row_pos", "estimate_number", "full_name")


def clients_with_join_date(spark: SparkSession, tables: str) -> DataFrame:
    """Each export name's newest record with its first creation date in the batch."""
    batch = month_batch(spark, tables)
    export = read_table(spark, tables, CLIENT_EXPORT).select(
        clean_name(F.col("full_name")).alias("full_name"), "row_pos", "source_client_id"
    )
    survivors = keep_latest(export.filter(~is_blank("full_name")), "full_name")
    return survivors.join(first_created_dates(batch), "full_name", "left").select(
        "full_name", "row_pos", "source_client_id", F.col("first_estimate_date").alias("join_date")
    )


CHECKS = ("rows", "unparseable_values", "blank_names", "unknown_clients", "repeated_numbers", "already_stored")


def batch_checks(batch: DataFrame, kind: str, table_name: str, known: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """(table_name, check, value) for one batch: the dry-run checks of a monthly load.

    Each row is flagged by three joins against small distinct sets (known
    names, stored numbers, numbers repeated in the file), then one aggregate
    counts every check in a single pass over the batch.
    """
    number = number_column(kind)
    conformed = conform_extract(batch, kind).withColumn("_n", null_tokens(F.col(number)))
    repeated = (
        conformed.filter(F.col("_n").isNotNull())
        .groupBy("file_path", "_n")
        .agg(F.count(F.lit(1)).alias("_c"))
        .filter(F.col("_c") >= 2)
        .select("file_path", "_n", F.lit(True).alias("_repeated"))
    )
    # The history shrinks to the batch's numbers while it is scanned; it is never shuffled.
    stored_numbers = (
        stored_docs.select(F.col(number).alias("_n"))
        .join(conformed.select("_n"), "_n", "left_semi")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    known_names = known.select("full_name", F.lit(True).alias("_known"))
    flagged = (
        conformed.join(known_names, "full_name", "left")
        .join(stored_numbers, "_n", "left")
        .join(repeated, ["file_path", "_n"], "left")
    )
    blank = is_blank("full_name")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("parse_errors"), F.lit(0)).cast("long").alias("unparseable_values"),
        F.count_if(blank).alias("blank_names"),
        F.count_if(~blank & F.col("_known").isNull()).alias("unknown_clients"),
        F.count_if(F.col("_repeated").isNotNull()).alias("repeated_numbers"),
        F.count_if(F.col("_stored").isNotNull()).alias("already_stored"),
    )
    pairs = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(CHECKS)}, {pairs}) AS (check, value)"),
    ).select("table_name", "check", F.col("value").cast("long").alias("value"))


def validate_month_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Dry-run checks of the month's estimate and invoice files."""
    stored = stored_names(read_table(spark, tables, CLIENT_STORE))
    exported = clean_names(read_table(spark, tables, CLIENT_EXPORT), "full_name")
    known = stored.unionByName(exported).distinct()
    parts = []
    for kind in ("estimate", "invoice"):
        parts.append(
            batch_checks(
                month_batch(spark, tables, kind),
                kind,
                extract_table(kind),
                known,
                read_table(spark, tables, stored_table(kind)),
            )
        )
    checks = parts[0].unionByName(parts[1])
    passed = F.when(F.col("check") == "rows", F.lit(True)).otherwise(F.col("value") == 0)
    return checks.withColumn("passed", passed)


# Reference SQL (DuckDB) of the jobs above, over the tables as views.

_BATCH_NAMES = f"""
WITH batch AS (
  SELECT * FROM estimate_extract WHERE file_path = 'estimates/{MONTH_LOAD_YEAR}/{MONTH_LOAD_YEAR}-{MONTH_LOAD_MONTH}.csv'),
batch_names AS (
  SELECT DISTINCT n AS full_name FROM (SELECT {S.clean_name("client_name")} AS n FROM batch)
  WHERE n IS NOT NULL AND n <> ''),
stored AS (SELECT DISTINCT full_name FROM client_store WHERE full_name IS NOT NULL),
export_names AS (
  SELECT DISTINCT n AS full_name FROM (SELECT {S.clean_name("full_name")} AS n FROM client_export)
  WHERE n IS NOT NULL AND n <> ''),
new_names AS (SELECT full_name FROM batch_names WHERE full_name NOT IN (SELECT full_name FROM stored))
"""

NEW_ESTIMATE_NAMES_SQL = _BATCH_NAMES + "SELECT full_name FROM new_names"

ORPHAN_NAMES_SQL = _BATCH_NAMES + "SELECT full_name FROM new_names EXCEPT SELECT full_name FROM export_names"

INSERTABLE_NAMES_SQL = _BATCH_NAMES + "SELECT full_name FROM new_names INTERSECT SELECT full_name FROM export_names"

CASE_MISMATCHED_NAMES_SQL = (
    _BATCH_NAMES
    + """
SELECT n.full_name, a.full_name AS matched_name
FROM new_names n
JOIN (SELECT full_name FROM stored UNION SELECT full_name FROM export_names) a
  ON lower(n.full_name) = lower(a.full_name) AND n.full_name <> a.full_name
"""
)

NEW_CLIENT_ROWS_SQL = (
    _BATCH_NAMES
    + f"""
SELECT row_pos, {S.clean_name("full_name")} AS full_name, source_client_id FROM client_export
WHERE {S.clean_name("full_name")} IN (SELECT full_name FROM new_names)
"""
)

ORPHAN_ESTIMATES_SQL = (
    _BATCH_NAMES
    + f"""
SELECT row_pos, estimate_number, {S.clean_name("client_name")} AS full_name FROM batch
WHERE {S.clean_name("client_name")} IN (
  SELECT full_name FROM new_names EXCEPT SELECT full_name FROM export_names)
"""
)

CLIENTS_WITH_JOIN_DATE_SQL = (
    _BATCH_NAMES
    + f"""
, survivors AS (
  SELECT full_name, row_pos, source_client_id FROM (
    SELECT {S.clean_name("full_name")} AS full_name, row_pos, source_client_id,
      row_number() OVER (PARTITION BY {S.clean_name("full_name")}
                         ORDER BY source_client_id DESC NULLS LAST, row_pos) AS rn
    FROM client_export) WHERE rn = 1 AND full_name IS NOT NULL AND full_name <> ''),
firsts AS (
  SELECT {S.clean_name("client_name")} AS full_name, min({S.date(S.nt("date_created"))}) AS join_date
  FROM batch GROUP BY 1)
SELECT s.full_name, s.row_pos, s.source_client_id, f.join_date
FROM survivors s LEFT JOIN firsts f ON s.full_name = f.full_name
"""
)


def _batch_check_sql(kind: str) -> str:
    table = extract_table(kind)
    number = number_column(kind)
    path = f"{kind}s/{MONTH_LOAD_YEAR}/{MONTH_LOAD_YEAR}-{MONTH_LOAD_MONTH}.csv"
    amounts = ["subtotal", "sales_tax", "tax", "total"] if kind == "estimate" else [
        "subtotal", "tax", "total", "payment_received_less_refunds"]
    bad = " + ".join([f"CAST({S.failed_amount(a)} AS INT)" for a in amounts] + [
        f"CAST({S.failed_date(d)} AS INT)" for d in ("date_issued", "date_created")])
    name = S.clean_name("client_name")
    return f"""
SELECT '{table}' AS table_name, 'rows' AS "check", count(*) AS value FROM b_{kind}
UNION ALL SELECT '{table}', 'unparseable_values', coalesce(sum({bad}), 0) FROM b_{kind}
UNION ALL SELECT '{table}', 'blank_names', count(*) FILTER (WHERE {name} IS NULL OR {name} = '') FROM b_{kind}
UNION ALL SELECT '{table}', 'unknown_clients', count(*) FROM b_{kind}
  WHERE {name} <> '' AND {name} NOT IN (SELECT full_name FROM known)
UNION ALL SELECT '{table}', 'repeated_numbers', count(*) FROM (
  SELECT count(*) OVER (PARTITION BY {S.nt(number)}) AS c, {S.nt(number)} AS n FROM b_{kind}) WHERE n IS NOT NULL AND c >= 2
UNION ALL SELECT '{table}', 'already_stored', count(*) FROM b_{kind}
  WHERE {S.nt(number)} IN (SELECT {number} FROM {stored_table(kind)} WHERE {number} IS NOT NULL)
"""


VALIDATE_MONTH_BATCH_SQL = (
    _BATCH_NAMES
    + f""",
known AS (SELECT full_name FROM stored UNION SELECT full_name FROM export_names),
b_estimate AS (SELECT * FROM estimate_extract
  WHERE file_path = 'estimates/{MONTH_LOAD_YEAR}/{MONTH_LOAD_YEAR}-{MONTH_LOAD_MONTH}.csv'),
b_invoice AS (SELECT * FROM invoice_extract
  WHERE file_path = 'invoices/{MONTH_LOAD_YEAR}/{MONTH_LOAD_YEAR}-{MONTH_LOAD_MONTH}.csv'),
checks AS ({_batch_check_sql("estimate")} UNION ALL {_batch_check_sql("invoice")})
SELECT table_name, "check", CAST(value AS BIGINT) AS value,
       CASE WHEN "check" = 'rows' THEN true ELSE value = 0 END AS passed
FROM checks
"""
)
