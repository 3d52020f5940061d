import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    NOW,
    list_data_files,
    collect_sorted,
    make_source_df,
    make_trips_df,
    parse_utc,
    write_gzip_lines,
)
from tripledger import scratch
from tripledger.analytics.marts import DAILY
from tripledger.cli import main
from tripledger.plans.run import STEPS, Run, StepFailed
from tripledger.rehearsals.runs import LakeWithFailingLoad
from tripledger.rehearsals.sandbox import Interrupted, expect_injected_failure
from tripledger.schemas import START


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = main(
            [*map(str, args), "--lake", str(tmp_path), "--now", "2024-03-11T00:00:00Z"]
        )
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_failed_step_returns_nonzero_exit_code(spark, lake, tmp_path, command):
    make_source_df(spark, "soon").write.parquet(f"{tmp_path}/source")
    assert command("run", "--strict", "--source", tmp_path / "source") == (1, None)
    assert not lake.warehouse.folder.exists()


@pytest.mark.parametrize("step", ["transform", "dq", "export"])
def test_publish_steps_fail_without_writing_before_initial_load(lake, command, step):
    assert command(step) == (1, None)
    assert lake.root.names() == []


@pytest.mark.parametrize(
    "line",
    [
        "dance",
        "run",
        "run --from dance",
        "compact",
        "follow --reload",
        "backfill --days 3",
    ],
)
def test_invalid_commands_are_rejected(command, line):
    with pytest.raises(SystemExit, match="2"):
        command(*line.split())


def test_interrupted_repair_resumes_and_is_idempotent(spark, lake):
    since = parse_utc("2024-01-01")
    source_df = make_source_df(spark, "2024-03-10", "2024-02-01")
    Run(lake, NOW, source_df.filter("record_id = 0")).execute(STEPS[:4])
    state_before = lake.log.current()
    files_before = list_data_files(lake.raw.folder)
    with pytest.raises(Interrupted):
        Run(LakeWithFailingLoad(lake.root), NOW, source_df.union(source_df)).repair(
            since
        )
    assert Run(lake, NOW, source_df).repair(since)["recovered"] == {}
    assert collect_sorted(lake.mart(DAILY.name).read(), "total_trips") == [(1,), (1,)]
    assert Run(lake, NOW, source_df).repair(since) == {"recovered": {}}
    assert (lake.log.current(), lake.raw.read().count()) == (state_before, 2)
    assert files_before < list_data_files(lake.raw.folder)


def test_incremental_publish_reads_only_changed_dates_and_matches_rebuild(spark, lake):
    unchanged, emptied, revised, appended = (date(2024, 3, day) for day in range(1, 5))

    def publish(**options) -> tuple[dict, dict]:
        counts = Run(lake, NOW, **options).execute(["transform", "dq"])["dq"]
        return counts, {
            name: collect_sorted(mart.read()) for name, mart in lake.marts.items()
        }

    days = [unchanged, emptied, revised, appended, None]
    lake.trips.upsert(
        make_trips_df(spark, [{"trip_date": day, "fare": 1.0} for day in days])
    )
    publish()
    moved_trip = {"business_key": "k1", "trip_date": revised, "fare": -5.0}
    lake.trips.upsert(make_trips_df(spark, [moved_trip]))
    columns = "(business_key, fare, trip_date)"
    spark.sql(
        f"INSERT INTO {lake.trips.name} {columns} VALUES ('new', 2, DATE '{appended}')"
    )

    # Corrupt the unchanged partition's file so that any read of it fails.
    (data_file,) = list_data_files(lake.trips.folder / f"trip_date={unchanged}")
    contents = data_file.read_bytes()
    data_file.write_bytes(bytes(len(contents)))
    counts, marts = publish()
    data_file.write_bytes(contents)

    assert (counts["total_trips"], counts["negative_measure"]) == (6, 1)
    revenue = collect_sorted(lake.mart(DAILY.name).read(), "trip_date", "total_revenue")
    assert revenue == [(unchanged, 1), (revised, -4), (appended, 3)]
    files_before = list_data_files(lake.mart(DAILY.name).folder)
    assert publish(reload=True) == (counts, marts)
    assert files_before.isdisjoint(list_data_files(lake.mart(DAILY.name).folder))

    lake.mart(DAILY.name).overwrite(make_trips_df(spark, []))
    assert publish() == (counts, marts)


def test_expect_injected_failure_raises_when_nothing_fails():
    with pytest.raises(RuntimeError, match="ran to its end"), expect_injected_failure():
        pass


def test_unknown_step_is_rejected_before_any_step_runs(spark, lake):
    with pytest.raises(ValueError, match="dance"):
        Run(lake, NOW, make_source_df(spark, "2024-03-10")).execute(["ingest", "dance"])
    assert lake.raw.days() == []


def test_run_handles_min_and_max_start_timestamps(spark, lake, tmp_path):
    min_date_lines = (
        json.dumps({START: f"0001-01-01T00:00:00{offset}"})
        for offset in ("Z", "+05:30")
    )
    write_gzip_lines(tmp_path / "raw/dt=0001-01-01/part-1.jsonl.gz", *min_date_lines)
    source_df = make_source_df(
        spark, "9999-12-31T23:59:59", "9999-12-31T23:59:59-06:00"
    )
    reports = Run(lake, NOW, source_df).execute()
    assert (reports["ingest"].rejected_rows, reports["dq"]["total_trips"]) == (1, 3)
    exported_df = lake.exports.read(DAILY.name, DAILY.columns)
    assert collect_sorted(exported_df, "trip_date") == [(date.min,), (date.max,)]


def test_failed_load_preserves_upstream_output_and_publishes_nothing(spark, lake):
    with pytest.raises(StepFailed) as exc_info:
        Run(
            LakeWithFailingLoad(lake.root),
            NOW,
            make_source_df(spark, "2024-03-09", "2024-03-10"),
        ).execute()
    assert exc_info.value.step == "load"
    assert (
        lake.log.current().rows_downloaded,
        len(lake.staged.days()),
        lake.trips.read().count(),
    ) == (2, 2, 1)
    assert lake.warehouse.folder.names() == ["stg_trips"]
    assert not lake.exports.folder.exists()


def test_materialize_temporarily_uses_checkpoint_dir_and_deletes_only_its_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.materialize_temporarily(spark.range(3)) as df:
        assert all(str(checkpoint_dir) in path for path in df.inputFiles())
        assert df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
