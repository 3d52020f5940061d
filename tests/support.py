"""Helpers for building small test tables and comparing results."""

import gzip
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tripledger.schemas import SOURCE_RECORD, START, STORED_TRIP

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOW = parse_utc("2024-03-11")


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_trips_df(spark, rows) -> DataFrame:
    """Build warehouse trip rows, defaulting to unique business keys and a shared trip date."""
    records = [
        {"business_key": f"k{n}", "trip_date": NOW.date()} | row
        for n, row in enumerate(rows)
    ]
    return make_df(spark, STORED_TRIP, records)


def make_source_df(spark, *records) -> DataFrame:
    """Build source records published at `NOW` from start timestamps or dicts of field overrides."""
    rows = [
        {"record_id": n, "published_at": NOW, "trip_id": f"t{n}", "fare": "10"}
        | (record if isinstance(record, dict) else {START: record})
        for n, record in enumerate(records)
    ]
    return make_df(spark, SOURCE_RECORD, rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple):
        rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
        return [
            str(value) for value in row if not isinstance(value, float)
        ], rounded_floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def collect_sorted(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    return _sorted_rows(df.select(*columns or ["*"]).toArrow())


def evaluate(spark, column_fn, dtype: str, values) -> list:
    """Apply a column function to each of `values` and return the results."""
    df = make_df(spark, {"value": dtype}, [(value,) for value in values])
    return df.select(column_fn(df["value"])).toArrow().column(0).to_pylist()


def run_sql(snapshot_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, snapshot_dir: str, query: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(snapshot_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def write_gzip_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def measure_shuffle_bytes(spark, job) -> int:
    """Return the shuffle bytes written by `job()`. Requires a local-mode Spark session."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    bytes_written = (
        metrics.getSourcesByName("executor").head().METRIC_SHUFFLE_BYTES_WRITTEN()
    )
    before = bytes_written.getCount()
    job()
    return bytes_written.getCount() - before


def list_data_files(directory) -> set[Path]:
    """Return the part files under `directory`.

    Spark gives every file it writes a new name, so equal sets mean nothing was rewritten.
    """
    return set(Path(directory.path).rglob("part-*"))
