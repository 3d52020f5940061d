"""Test the feed monitoring audits against hand-computed results."""

from datetime import date, timedelta

from tests.support import NOW, collect_sorted, make_source_df, make_trips_df, parse_utc
from tripledger.audits.monitoring import volume_alerts
from tripledger.audits.source import ingest_audit
from tripledger.schemas import START
from tripledger.sources.state import WatermarkPolicy


def test_future_dated_record_does_not_affect_capped_watermark(spark):
    tomorrow = NOW + timedelta(days=1)
    past_records = [
        "2024-03-10T10:00:00",
        {START: "2024-03-10T11:00:00", "published_at": tomorrow},
    ]
    for records in (past_records, [*past_records, "2024-04-20"]):
        runs_df = ingest_audit(
            make_source_df(spark, *records),
            [NOW, tomorrow],
            WatermarkPolicy(capped=True),
        )
        assert collect_sorted(
            runs_df, "run_at", "start_watermark", "end_watermark"
        ) == [
            (NOW, "2024-01-11T00:00:00Z", "2024-03-10T10:00:00Z"),
            (parse_utc("2024-03-12"), "2024-03-10T04:00:00Z", "2024-03-10T11:00:00Z"),
        ]


def test_single_outlier_day_does_not_cause_false_high_volume_alerts(spark):
    sunday_counts = [1, 20, 22, 21, 50, 0, 5]
    rows = [
        {"trip_date": date(2023, 12, 31) + timedelta(weeks=week)}
        for week, trip_count in enumerate(sunday_counts)
        for _ in range(trip_count)
    ]
    alerts_df = volume_alerts(make_trips_df(spark, rows)).filter(
        "weekday(trip_date) = 6"
    )
    assert [
        row[1:]
        for row in collect_sorted(alerts_df, "trip_date", "usual_trips", "status")
    ] == [
        *[(None, "no_baseline")] * 3,
        (20, "ok"),
        (20.5, "high"),
        (21.5, "missing"),
        (22, "low"),
    ]
