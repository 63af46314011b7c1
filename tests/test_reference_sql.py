"""Every job that carries reference SQL gives the same rows as that SQL in DuckDB.

The SQL is written independently of the DataFrame plan; both run over the
same Parquet tables, at sf0.01 and over the small table copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from ledgerline.plans import (
    batch_jobs,
    client_jobs,
    export_jobs,
    extract_jobs,
    load_jobs,
    matching_jobs,
    month_jobs,
    report_jobs,
    upkeep_jobs,
)

PAIRS = {
    "clients_first_per_name": (client_jobs.clients_first_per_name, client_jobs.CLIENTS_FIRST_PER_NAME_SQL),
    "clients_latest_per_name": (client_jobs.clients_latest_per_name, client_jobs.CLIENTS_LATEST_PER_NAME_SQL),
    "duplicate_name_rows": (client_jobs.duplicate_name_rows, client_jobs.DUPLICATE_NAME_ROWS_SQL),
    "sanitize_client_strings": (client_jobs.sanitize_client_strings, client_jobs.SANITIZE_CLIENT_STRINGS_SQL),
    "clean_client_columns": (client_jobs.clean_client_columns, client_jobs.CLEAN_CLIENT_COLUMNS_SQL),
    "all_known_names": (client_jobs.all_known_names, client_jobs.ALL_KNOWN_NAMES_SQL),
    "new_estimate_names": (batch_jobs.new_estimate_names, batch_jobs.NEW_ESTIMATE_NAMES_SQL),
    "orphan_names": (batch_jobs.orphan_names_job, batch_jobs.ORPHAN_NAMES_SQL),
    "insertable_names": (batch_jobs.insertable_names_job, batch_jobs.INSERTABLE_NAMES_SQL),
    "case_mismatched_names": (batch_jobs.case_mismatched_names, batch_jobs.CASE_MISMATCHED_NAMES_SQL),
    "new_client_rows": (batch_jobs.new_client_rows, batch_jobs.NEW_CLIENT_ROWS_SQL),
    "orphan_estimates": (batch_jobs.orphan_estimates, batch_jobs.ORPHAN_ESTIMATES_SQL),
    "clients_with_join_date": (batch_jobs.clients_with_join_date, batch_jobs.CLIENTS_WITH_JOIN_DATE_SQL),
    "validate_month_batch": (batch_jobs.validate_month_batch, batch_jobs.VALIDATE_MONTH_BATCH_SQL),
    "conform_estimate_extract": (extract_jobs.conform_estimate_extract, extract_jobs.CONFORM_ESTIMATE_EXTRACT_SQL),
    "conform_invoice_extract": (extract_jobs.conform_invoice_extract, extract_jobs.CONFORM_INVOICE_EXTRACT_SQL),
    "coercion_rejects": (extract_jobs.coercion_rejects, extract_jobs.COERCION_REJECTS_SQL),
    "blank_name_rejects": (extract_jobs.blank_name_rejects, extract_jobs.BLANK_NAME_REJECTS_SQL),
    "file_load_status": (extract_jobs.file_load_status, extract_jobs.FILE_LOAD_STATUS_SQL),
    "extract_file_profile": (extract_jobs.extract_file_profile, extract_jobs.EXTRACT_FILE_PROFILE_SQL),
    "duplicate_documents": (extract_jobs.duplicate_documents, extract_jobs.DUPLICATE_DOCUMENTS_SQL),
    "late_documents": (extract_jobs.late_documents, extract_jobs.LATE_DOCUMENTS_SQL),
    "unknown_client_documents": (extract_jobs.unknown_client_documents, extract_jobs.UNKNOWN_CLIENT_DOCUMENTS_SQL),
    "stub_clients": (extract_jobs.stub_clients, extract_jobs.STUB_CLIENTS_SQL),
    "first_estimate_date": (extract_jobs.first_estimate_date, extract_jobs.FIRST_ESTIMATE_DATE_SQL),
    "export_customers": (export_jobs.export_customers, export_jobs.EXPORT_CUSTOMERS_SQL),
    "export_leads": (export_jobs.export_leads, export_jobs.EXPORT_LEADS_SQL),
    "export_all_clients": (export_jobs.export_all_clients, export_jobs.EXPORT_ALL_CLIENTS_SQL),
    "export_missing_email": (export_jobs.export_missing_email, export_jobs.EXPORT_MISSING_EMAIL_SQL),
    "export_email_issues": (export_jobs.export_email_issues, export_jobs.EXPORT_EMAIL_ISSUES_SQL),
    "email_validity_flags": (export_jobs.email_validity_flags, export_jobs.EMAIL_VALIDITY_FLAGS_SQL),
    "one_name_per_email": (export_jobs.one_name_per_email, export_jobs.ONE_NAME_PER_EMAIL_SQL),
    "emails_shared_by_names": (export_jobs.emails_shared_by_names, export_jobs.EMAILS_SHARED_BY_NAMES_SQL),
    "customer_segments": (export_jobs.customer_segments, export_jobs.CUSTOMER_SEGMENTS_SQL),
    "clients_without_documents": (export_jobs.clients_without_documents, export_jobs.CLIENTS_WITHOUT_DOCUMENTS_SQL),
    "lead_aging": (export_jobs.lead_aging, export_jobs.LEAD_AGING_SQL),
    "fuzzy_duplicate_clients": (export_jobs.fuzzy_duplicate_clients, export_jobs.FUZZY_DUPLICATE_CLIENTS_SQL),
    "clients_joined_per_month": (report_jobs.clients_joined_per_month, report_jobs.CLIENTS_JOINED_PER_MONTH_SQL),
    "estimates_per_month": (report_jobs.estimates_per_month, report_jobs.ESTIMATES_PER_MONTH_SQL),
    "invoices_per_month": (report_jobs.invoices_per_month, report_jobs.INVOICES_PER_MONTH_SQL),
    "invoice_value_per_month": (report_jobs.invoice_value_per_month, report_jobs.INVOICE_VALUE_PER_MONTH_SQL),
    "client_value_per_month": (report_jobs.client_value_per_month, report_jobs.CLIENT_VALUE_PER_MONTH_SQL),
    "positive_client_value": (report_jobs.positive_client_value, report_jobs.POSITIVE_CLIENT_VALUE_SQL),
    "top5_clients_literal": (report_jobs.top5_clients_literal, report_jobs.TOP5_CLIENTS_LITERAL_SQL),
    "bottom5_clients_literal": (report_jobs.bottom5_clients_literal, report_jobs.BOTTOM5_CLIENTS_LITERAL_SQL),
    "top_clients_per_month": (report_jobs.top_clients_per_month, report_jobs.TOP_CLIENTS_PER_MONTH_SQL),
    "bottom_clients_per_month": (report_jobs.bottom_clients_per_month, report_jobs.BOTTOM_CLIENTS_PER_MONTH_SQL),
    "top5_value_per_month": (report_jobs.top5_value_per_month, report_jobs.TOP5_VALUE_PER_MONTH_SQL),
    "bottom5_value_per_month": (report_jobs.bottom5_value_per_month, report_jobs.BOTTOM5_VALUE_PER_MONTH_SQL),
    "invoice_value_grid": (report_jobs.invoice_value_grid, report_jobs.INVOICE_VALUE_GRID_SQL),
    "invoice_value_by_year_pivot": (report_jobs.invoice_value_by_year_pivot, report_jobs.INVOICE_VALUE_BY_YEAR_PIVOT_SQL),
    "invoice_value_yoy_change": (report_jobs.invoice_value_yoy_change, report_jobs.INVOICE_VALUE_YOY_CHANGE_SQL),
    "cumulative_invoice_value_by_year": (
        report_jobs.cumulative_invoice_value_by_year,
        report_jobs.CUMULATIVE_INVOICE_VALUE_BY_YEAR_SQL,
    ),
    "join_month_year_spans": (report_jobs.join_month_year_spans, report_jobs.JOIN_MONTH_YEAR_SPANS_SQL),
    "monthly_report_series": (report_jobs.monthly_report_series, report_jobs.MONTHLY_REPORT_SERIES_SQL),
    "estimate_conversion_by_month": (
        report_jobs.estimate_conversion_by_month,
        report_jobs.ESTIMATE_CONVERSION_BY_MONTH_SQL,
    ),
    "client_lifetime_value": (report_jobs.client_lifetime_value, report_jobs.CLIENT_LIFETIME_VALUE_SQL),
    "outstanding_invoice_balances": (
        report_jobs.outstanding_invoice_balances,
        report_jobs.OUTSTANDING_INVOICE_BALANCES_SQL,
    ),
    "dormant_customers": (report_jobs.dormant_customers, report_jobs.DORMANT_CUSTOMERS_SQL),
    "total_mismatch_documents": (report_jobs.total_mismatch_documents, report_jobs.TOTAL_MISMATCH_DOCUMENTS_SQL),
    "earliest_issue_date": (report_jobs.earliest_issue_date, report_jobs.EARLIEST_ISSUE_DATE_SQL),
    "clients_loaded_on_day": (report_jobs.clients_loaded_on_day, report_jobs.CLIENTS_LOADED_ON_DAY_SQL),
    "client_first_invoice_lag": (report_jobs.client_first_invoice_lag, report_jobs.CLIENT_FIRST_INVOICE_LAG_SQL),
    "repeat_customers_per_year": (report_jobs.repeat_customers_per_year, report_jobs.REPEAT_CUSTOMERS_PER_YEAR_SQL),
    "invoice_payment_status": (report_jobs.invoice_payment_status, report_jobs.INVOICE_PAYMENT_STATUS_SQL),
    "backfill_join_date": (report_jobs.backfill_join_date, report_jobs.BACKFILL_JOIN_DATE_SQL),
    "dedupe_stored_invoices": (report_jobs.dedupe_stored_invoices, report_jobs.DEDUPE_STORED_INVOICES_SQL),
    "load_clients_full": (load_jobs.load_clients_full, load_jobs.LOAD_CLIENTS_FULL_SQL),
    "load_estimates_full": (load_jobs.load_estimates_full, load_jobs.LOAD_ESTIMATES_FULL_SQL),
    "load_invoices_full": (load_jobs.load_invoices_full, load_jobs.LOAD_INVOICES_FULL_SQL),
    "load_new_clients_month": (load_jobs.load_new_clients_month, load_jobs.LOAD_NEW_CLIENTS_MONTH_SQL),
    "load_estimates_month": (load_jobs.load_estimates_month, load_jobs.LOAD_ESTIMATES_MONTH_SQL),
    "load_invoices_month": (load_jobs.load_invoices_month, load_jobs.LOAD_INVOICES_MONTH_SQL),
    "latest_document_versions": (extract_jobs.latest_document_versions, extract_jobs.LATEST_DOCUMENT_VERSIONS_SQL),
    "backfill_join_date_audit": (report_jobs.backfill_join_date_audit, report_jobs.BACKFILL_JOIN_DATE_AUDIT_SQL),
    "invoice_source_estimate": (matching_jobs.invoice_source_estimate, matching_jobs.INVOICE_SOURCE_ESTIMATE_SQL),
    "refresh_stored_clients": (upkeep_jobs.refresh_stored_clients, upkeep_jobs.REFRESH_STORED_CLIENTS_SQL),
    "merge_duplicate_clients": (upkeep_jobs.merge_duplicate_clients, upkeep_jobs.MERGE_DUPLICATE_CLIENTS_SQL),
    "undo_month_load": (upkeep_jobs.undo_month_load, upkeep_jobs.UNDO_MONTH_LOAD_SQL),
    "recover_client_emails": (upkeep_jobs.recover_client_emails, upkeep_jobs.RECOVER_CLIENT_EMAILS_SQL),
    "refresh_stored_documents": (upkeep_jobs.refresh_stored_documents, upkeep_jobs.REFRESH_STORED_DOCUMENTS_SQL),
    "mailing_list_changes": (month_jobs.mailing_list_changes, month_jobs.MAILING_LIST_CHANGES_SQL),
    "quoted_jobs": (matching_jobs.quoted_jobs, matching_jobs.QUOTED_JOBS_SQL),
    "invoice_value_by_place": (report_jobs.invoice_value_by_place, report_jobs.INVOICE_VALUE_BY_PLACE_SQL),
}


def _check(spark, folder, name):
    job, sql = PAIRS[name]
    got = job(spark, folder)
    rows = [tuple(r) for r in got.collect()]
    cols, ref = duckdb_rows(folder, sql)
    assert len(cols) == len(got.columns)
    problem = diff(rows, ref)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows next to the test tables")
    _check(spark, odd, name)
