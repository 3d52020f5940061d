"""Trip schemas for each layer, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

KEY = "business_key"
START = "trip_start_timestamp"
END = "trip_end_timestamp"
PICKUP = "pickup_community_area"
DROPOFF = "dropoff_community_area"

# Trip fields as received from the source, all as strings.
TRIP_FIELDS = (
    "trip_id",
    "taxi_id",
    START,
    END,
    "trip_seconds",
    "trip_miles",
    PICKUP,
    DROPOFF,
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_centroid_location",
)
TIME_FIELDS = (START, END)
AREA_FIELDS = (PICKUP, DROPOFF)
# Measures are parsed during staging. Charges are not revenue and remain strings until the load.
MEASURE_FIELDS = ("trip_miles", "fare", "tips", "trip_seconds")
CHARGE_FIELDS = ("trip_total", "extras", "tolls")
# Maximum length, in characters, of these columns in the warehouse. Longer values are truncated.
TEXT_LIMITS = {"taxi_id": 64, "payment_type": 64, "company": 128, "trip_id": 64}

CALENDAR_COLUMNS: Columns = {
    "trip_date": "date",
    "trip_hour": "int",
    "weekday": "int",
    "is_weekend": "boolean",
}
OUTLIER_MEASURES = ("trip_miles", "fare", "trip_seconds")
OUTLIER_FLAGS = tuple(f"outlier_{measure}" for measure in OUTLIER_MEASURES)

TRIP_STRING_COLUMNS: Columns = dict.fromkeys(TRIP_FIELDS, "string")

SOURCE_RECORD: Columns = {
    "record_id": "bigint",
    "published_at": "timestamp",
    **TRIP_STRING_COLUMNS,
}

RAW_TRIP: Columns = {
    "ingest_seq": "bigint",
    "ingest_batch": "bigint",
    "record_id": "bigint",
    **TRIP_STRING_COLUMNS,
    "dt": "string",
}

RAW_LINE: Columns = {
    "line_id": "bigint",
    "file_name": "string",
    "json_text": "string",
    "dt": "string",
}

API_RESPONSE: Columns = {
    "response_id": "bigint",
    "pull_id": "bigint",
    "page_no": "int",
    "http_status": "int",
    "body": "string",
}

INGEST_RUN: Columns = {
    "run_id": "bigint",
    "last_watermark": "string",
    "last_run_utc": "string",
    "rows_downloaded": "bigint",
}

STAGED_TRIP: Columns = {
    "dt": "date",
    "business_key": "string",
    "ingest_seq": "bigint",
    **TRIP_STRING_COLUMNS,
    **dict.fromkeys(TIME_FIELDS, "timestamp"),
    **dict.fromkeys(MEASURE_FIELDS, "double"),
    **CALENDAR_COLUMNS,
    **dict.fromkeys(OUTLIER_FLAGS, "boolean"),
}

# Partitions whose raw lines have extra fields store them in a map keyed by snake_case name.
EXTENDED_TRIP: Columns = {**STAGED_TRIP, "other_fields": "map<string,string>"}

# The columns written by the load step, in warehouse table order.
CONFORMED_TRIP: Columns = {
    "business_key": "string",
    **dict.fromkeys(TIME_FIELDS, "timestamp"),
    **CALENDAR_COLUMNS,
    **dict.fromkeys(MEASURE_FIELDS, "double"),
    **dict.fromkeys(AREA_FIELDS, "string"),
    **dict.fromkeys(TEXT_LIMITS, "string"),
    **dict.fromkeys(CHARGE_FIELDS, "double"),
    **dict.fromkeys(OUTLIER_FLAGS, "boolean"),
}

STORED_TRIP: Columns = {**CONFORMED_TRIP, "loaded_at": "timestamp"}

# Rows staged by an external tool: loosely typed, with a sequence number giving the load order.
STAGED_BATCH_TRIP: Columns = {
    "stage_seq": "bigint",
    "dt": "date",
    **CONFORMED_TRIP,
    "is_weekend": "double",
    **dict.fromkeys((*CHARGE_FIELDS, *OUTLIER_FLAGS), "string"),
}


def to_ddl(columns: Columns) -> str:
    """Return the schema as a DDL string for Spark readers and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
