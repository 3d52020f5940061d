"""Check that analyses and audits match their reference SQL and use scalable query plans."""

import inspect

import pytest

from tests.support import assert_matches_sql
from tripledger.analytics import queries as analytics
from tripledger.analytics import sql as analytics_sql
from tripledger.audits import queries as audits
from tripledger.audits import sql as audits_sql
from tripledger.models import queries as models
from tripledger.models import sql as models_sql

EXPECTED_SQL = {
    query: getattr(sql, name.upper())
    for queries, sql in (
        (analytics, analytics_sql),
        (audits, audits_sql),
        (models, models_sql),
    )
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if hasattr(sql, name.upper())
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_report_matches_sql_on_dirty_rows(spark, odd, query):
    assert_matches_sql(query(spark, odd), odd, EXPECTED_SQL[query])


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_report_matches_sql_on_realistic_trips(spark, sample, query, capsys):
    result_df = query(spark, sample)
    plan = get_query_plan(result_df, capsys)
    for forbidden_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "collect_list",
    ):
        assert forbidden_operator not in plan
    assert_matches_sql(result_df, sample, EXPECTED_SQL[query])


@pytest.mark.parametrize(
    "query", [audits.stage_audit, audits.load_audit, audits.ingest_audit]
)
def test_audit_totals_are_zero_for_empty_input(spark, empty, query):
    assert_matches_sql(query(spark, empty), empty, EXPECTED_SQL[query])


def test_daily_mart_reads_four_columns_and_shuffles_once(spark, sample, capsys):
    plan = get_query_plan(analytics.daily_kpis(spark, sample), capsys)
    assert (
        "ReadSchema: struct<trip_date:date,fare:double,tips:double,trip_seconds:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(trip_date)]" in plan
    assert plan.count(") Exchange") == 1


def test_executive_mart_scans_once_and_applies_top_n_before_shuffle(
    spark, sample, capsys
):
    plan = get_query_plan(analytics.executive_kpis(spark, sample), capsys)
    assert plan.count(") Scan parquet") == 1
    assert "row_number(), 10, Partial" in plan
    assert "Join" not in plan
