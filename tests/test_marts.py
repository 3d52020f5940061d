"""Test KPI formulas against hand-computed results, and mart storage and export."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tests.support import NOW, make_df, collect_sorted, make_trips_df
from tripledger.analytics.marts import DAILY, PAYMENT_MIX, TAXI_DAILY, executive_kpis
from tripledger.functions.sql import dimension_member
from tripledger.plans import star
from tripledger.schemas import PICKUP

MARCH_DATES = [date(2024, 3, day) for day in (1, 2, 3)]


def test_null_measures_default_to_zero_and_trip_is_counted(spark):
    rows = [
        {"fare": 10.0, "tips": 2.0, "trip_seconds": 1800.0, "tolls": 5.0},
        {},
        {"trip_date": None},
    ]
    (actual,) = collect_sorted(DAILY.from_trips(make_trips_df(spark, rows)))
    assert actual == (NOW.date(), 2, 12, 1800, 0.5, 24, 6, 15, pytest.approx(1 / 6))


def test_negative_hours_produce_hourly_revenue_only_in_executive_mart(spark):
    trips_df = make_trips_df(spark, [{"fare": 10.0, "trip_seconds": -3600.0}])
    assert DAILY.from_trips(trips_df).first().revenue_per_active_hour is None
    assert executive_kpis(trips_df).first().revenue_per_active_hour == -10


def test_ratios_are_null_when_amounts_sum_to_zero(spark):
    trips_df = make_trips_df(spark, [{"fare": fare} for fare in (0.1, 0.2, -0.3)])
    assert collect_sorted(executive_kpis(trips_df)) == [
        (NOW.date(), 0, 0, None, None, None)
    ]


def test_ties_do_not_expand_top_n(spark):
    trips_df = make_trips_df(
        spark,
        [{"taxi_id": f"cab{n}", PICKUP: str(n % 4), "fare": 5.0} for n in range(12)],
    )
    assert executive_kpis(trips_df).first()[-2:] == pytest.approx((10 / 12, 3 / 4))


def test_missing_labels_are_grouped_as_unknown(spark):
    trips_df = make_trips_df(
        spark, [{"taxi_id": label} for label in (None, "", "unknown", "Unknown")]
    )
    assert collect_sorted(
        TAXI_DAILY.from_trips(trips_df), "taxi_id", "total_trips"
    ) == [
        ("Unknown", 1),
        ("unknown", 3),
    ]


def test_csv_export_round_trips_special_characters(spark, lake):
    labels = [
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        " padded ",
        "Crédit 🚕",
        '"',
        "#x",
    ]
    schema = {"label": "string", "rate": "double"}
    lake.exports.write("mart", make_df(spark, schema, [("stale", 1.0)]))
    assert lake.exports.write(
        "mart", make_df(spark, schema, [(label, None) for label in labels])
    ) == len(labels)

    (path,) = Path(lake.exports.folder.path, "mart.csv").glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == list(schema)
    assert sorted(rows) == [[label, ""] for label in sorted(labels)]
    assert collect_sorted(lake.exports.read("mart", schema)) == [
        (label, None) for label in sorted(labels)
    ]


def test_dimension_keys_are_rehashed_on_collision(spark, lake, monkeypatch):
    original_member_key = star.member_key
    monkeypatch.setattr(
        star,
        "member_key",
        lambda member, seed: original_member_key(member, seed) * min(seed, 1),
    )
    tables = star.build_star_schema(
        make_trips_df(spark, [{"taxi_id": "a"}, {"taxi_id": "b"}]), lake.warehouse
    )
    assert collect_sorted(
        star.denormalize_star_schema(tables), "business_key", "taxi_id"
    ) == [
        ("k0", "a"),
        ("k1", "b"),
    ]
