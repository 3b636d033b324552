"""Test built-in jobs against reference implementations on typical, edge-case and empty tables."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lakesmelt.jobs import (
    audits,
    audits_sql,
    discovery,
    discovery_sql,
    feeds,
    feeds_sql,
    gold,
    gold_sql,
    loads,
    loads_sql,
    rehearsals,
    silver,
    silver_sql,
)
from lakesmelt.jobs.lake import REPORT_FOLDER_SETTING, SCHEMA_PREFIX_SETTING
from lakesmelt.operators import skew
from lakesmelt.operators.source_reports import preview_json_fields
from lakesmelt.runs import Run
from lakesmelt.session import use_default_settings, generate_unique_name
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    fetch_duckdb_rows,
    create_df,
)

EXACT_JOBS = {
    audits.payments_with_incomplete_keys: audits_sql.PAYMENTS_WITH_INCOMPLETE_KEYS,
    audits.conflicting_payments: audits_sql.CONFLICTING_PAYMENTS,
    audits.payment_cleanup_report: audits_sql.PAYMENT_CLEANUP_REPORT,
    audits.payment_run_audit: audits_sql.PAYMENT_RUN_AUDIT,
    audits.payment_file_reconciliation: audits_sql.PAYMENT_FILE_RECONCILIATION,
    discovery.folder_tree: discovery_sql.FOLDER_TREE,
    discovery.requested_files: discovery_sql.REQUESTED_FILES,
    discovery.discovery_records: discovery_sql.DISCOVERY_RECORDS,
    discovery.requested_folder_formats: discovery_sql.REQUESTED_FOLDER_FORMATS,
    discovery.request_formats: discovery_sql.REQUEST_FORMATS,
    discovery.request_launch_checks: discovery_sql.REQUEST_LAUNCH_CHECKS,
    discovery.request_parameters: discovery_sql.REQUEST_PARAMETERS,
    discovery.shared_checkpoints: discovery_sql.SHARED_CHECKPOINTS,
    discovery.request_workloads: discovery_sql.REQUEST_WORKLOADS,
    feeds.invoice_column_history: feeds_sql.INVOICE_COLUMN_HISTORY,
    feeds.malformed_lines: feeds_sql.MALFORMED_LINES,
    gold.readings_summary_of_small_and_decimal_columns: gold_sql.READINGS_SUMMARY_OF_SMALL_AND_DECIMAL_COLUMNS,
    gold.latest_payments_summary: gold_sql.LATEST_PAYMENTS_SUMMARY,
    gold.payments_by_region_and_day: gold_sql.PAYMENTS_BY_REGION_AND_DAY,
    gold.payments_by_account_tier: gold_sql.PAYMENTS_BY_ACCOUNT_TIER,
    gold.payment_summary_history: gold_sql.PAYMENT_SUMMARY_HISTORY,
    loads.plant_sample_summary: loads_sql.PLANT_SAMPLE_SUMMARY,
    rehearsals.restated_readings_summary: gold_sql.READINGS_SUMMARY,
    rehearsals.restated_accounts_row_count: gold_sql.ACCOUNTS_ROW_COUNT,
    rehearsals.mistyped_key_among_rebuilds: silver_sql.PAYMENTS_UNDER_CHANGING_KEYS,
    rehearsals.schedule_that_fires_twice: loads_sql.SALES_DATASETS,
    silver.latest_payments: silver_sql.LATEST_PAYMENTS,
    silver.distinct_payments: silver_sql.DISTINCT_PAYMENTS,
    silver.payments_per_account_and_time: silver_sql.PAYMENTS_PER_ACCOUNT_AND_TIME,
    silver.payments_keeping_missing_ids: silver_sql.PAYMENTS_KEEPING_MISSING_IDS,
    silver.cleaned_accounts: silver_sql.CLEANED_ACCOUNTS,
    silver.latest_accounts: silver_sql.LATEST_ACCOUNTS,
    silver.distinct_readings: silver_sql.DISTINCT_READINGS,
    silver.plant_columns_in_use: silver_sql.PLANT_COLUMNS_IN_USE,
}
LOOKUP_JOBS = [
    discovery.requested_files,
    discovery.request_formats,
    discovery.request_launch_checks,
    discovery.request_workloads,
]
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    dict: "object",
    list: "list",
}


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, lake, job):
    assert_matches_sql(job(spark, lake), EXACT_JOBS[job], lake)


@pytest.mark.parametrize("job", LOOKUP_JOBS)
def test_job_matches_reference_sql_without_broadcast(
    spark, awkward_lake, job, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    assert_matches_sql(job(spark, awkward_lake), EXACT_JOBS[job], awkward_lake)


def test_jobs_publish_under_configured_schema_prefix(spark, sample_lake):
    prefix = generate_unique_name("finance")
    with use_default_settings(spark, {SCHEMA_PREFIX_SETTING: prefix}):
        row_count = gold.accounts_row_count(spark, sample_lake).first().row_count
    assert spark.table(f"{prefix}_silver.accounts").count() == row_count
    assert spark.table(f"{prefix}_gold.accounts_summary").columns == [
        "row_count",
        "_run_id",
    ]


def test_gold_run_id_reflects_job_start_time(spark, sample_lake):
    min_run_id = Run.starting().id
    assert gold.readings_summary(spark, sample_lake).first()["_run_id"] >= min_run_id


def test_reports_are_written_to_configured_destination(spark, sample_lake, tmp_path):
    with use_default_settings(spark, {REPORT_FOLDER_SETTING: tmp_path}):
        feeds.shipment_schema(spark, sample_lake)
        record_count = discovery.discovery_records(
            spark, sample_lake, destination=str(tmp_path / "audit")
        ).count()
    (schema_file,) = tmp_path.glob("shipment_schema/*.json")
    assert "carrier" in [
        field["name"] for field in json.loads(schema_file.read_text())["fields"]
    ]
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("audit/*/*.json")
        )
        == record_count
    )


def test_field_preview_handles_duplicate_json_keys(spark):
    lines_df = create_df(spark, "line_text string", *[('{"a":1,"b":2,"b":"x"}',)] * 5)
    assert_rows(
        preview_json_fields(lines_df, 1.0), [("a", "number", 5), ("b", "string", 5)]
    )


def test_key_candidate_estimates_are_within_tolerance(spark, lake):
    candidates = audits.payment_key_candidates(spark, lake).collect()
    expected = [
        *silver_sql.PAYMENT_COLUMNS.split(", "),
        "id,booked_at",
        "account_code,booked_at",
    ]
    assert [candidate.key_list for candidate in candidates] == expected
    for candidate in candidates:
        keys = fetch_duckdb_rows(
            lake, f"SELECT {candidate.key_list} FROM ({silver_sql.CLEANED_PAYMENTS})"
        )
        assert candidate.bronze_rows == len(keys)
        assert candidate.incomplete_rows == sum(None in key for key in keys)
        assert candidate.estimated_silver_rows == pytest.approx(
            len(set(map(repr, keys))), rel=0.02, abs=1
        )


def test_approximate_quantiles_are_within_rank_tolerance(spark, lake):
    summary = gold.payment_quantiles(spark, lake).collect()
    assert [row.column_name for row in summary] == ["id", "amount", "quantity"]
    for name, count, *estimates in summary:
        rows = fetch_duckdb_rows(
            lake,
            f"SELECT {name} FROM ({silver_sql.DISTINCT_PAYMENTS}) WHERE NOT isnan({name})",
        )
        values = sorted(value for (value,) in rows)
        assert count == len(values)
        if not values:
            assert estimates == [None, None, None]
            continue
        for probability, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 1 + count / 1000 for rank in ranks
            )


def test_shipment_schema_is_inferred_from_all_values(spark, lake):
    assert_rows(
        feeds.shipment_schema(spark, lake), _infer_field_types(_read_shipments(lake))
    )


def test_unsampled_field_preview_is_exact(spark, lake):
    expected = [(*pair, count) for pair, count in _count_field_types(lake).items()]
    assert_rows(feeds.shipment_field_preview(spark, lake, fraction=1.0), expected)


def test_sampled_field_preview_is_within_sampling_error(spark, sample_lake):
    lake = sample_lake.replace("sf0.001", "sf0.1")
    estimates = {
        (name, dtype): count
        for name, dtype, count in feeds.shipment_field_preview(spark, lake).collect()
    }
    expected = _count_field_types(lake)
    assert (
        {pair for pair, count in expected.items() if count >= 200}
        <= estimates.keys()
        <= expected.keys()
    )
    assert all(
        abs(count - expected[pair]) <= 20 + 12 * math.sqrt(expected[pair])
        for pair, count in estimates.items()
    )


def _read_shipments(lake: str) -> list[dict]:
    records = fetch_duckdb_rows(
        lake, f"SELECT record FROM ({feeds_sql.JSON_RECORDS}) WHERE record IS NOT NULL"
    )
    return [json.loads(record) for (record,) in records]


def _count_field_types(lake: str) -> Counter:
    return Counter(
        (name, JSON_TYPE_NAMES[type(value)])
        for record in _read_shipments(lake)
        for name, value in record.items()
    )


def _infer_field_types(records: list[dict], prefix: str = "") -> list[tuple[str, str]]:
    values_by_path = defaultdict(list)
    field_types = []
    for record in records:
        for name, value in record.items():
            values_by_path[prefix + name].append(value)
    for path, values in values_by_path.items():
        field_types.append((path, _infer_type(values)))
        if _infer_type(values) == "struct":
            field_types += _infer_field_types(
                [value for value in values if value], f"{path}."
            )
    return field_types


def _infer_type(values: list) -> str:
    types = {type(value) for value in values if value is not None}
    if types == {list}:
        return (
            f"array<{_infer_type([item for value in values for item in value or ()])}>"
        )
    compatible_types = {
        "bigint": {int},
        "double": {int, float},
        "boolean": {bool},
        "struct": {dict},
    }
    return next(
        (
            name
            for name, allowed in compatible_types.items()
            if types and types <= allowed
        ),
        "string",
    )
