"""Test that jobs preserve fields outside the schema, comparing values with Python's JSON parser."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import run_sql
from tripledger.functions.text import snake_case_header
from tripledger.rehearsals.sql import DRIFTING_TRIPS
from tripledger.rehearsals.streams import stream_extra_fields

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    float: "number",
    list: "array",
    dict: "object",
}


@pytest.fixture(params=["odd", "sample"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def try_parse_json(text: str | None):
    """Parse `text` as JSON, returning it unchanged if parsing fails."""
    try:
        return json.loads(text, parse_int=float, parse_constant=int)
    except (TypeError, ValueError):
        return text


def test_stream_stages_extra_fields_of_deduplicated_lines(spark, snapshot):
    query = f"""
        WITH {DRIFTING_TRIPS}
        SELECT dt, business_key, field_name, line_id, field_value
        FROM trips LEFT JOIN extra USING (line_id)
    """

    # DuckDB reformats numbers and nested values, so compare parsed values instead of strings.
    def index_by_key(table) -> dict:
        rows = (tuple(row.values()) for row in table.to_pylist())
        return {row[:4]: try_parse_json(row[4]) for row in rows}

    actual = stream_extra_fields(spark, snapshot).toArrow()
    assert index_by_key(actual) == index_by_key(run_sql(snapshot, query))
