"""Schema drift handling for JSON lines whose field names are not known in advance.

Lines are parsed into maps, so a new field never changes a schema. If a date partition has several
spellings of a field name, the first one seen is used for all its lines; values are never merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.parsing import extract_raw_json_values, parse_json_object
from tripledger.functions.text import snake_case
from tripledger.operators.cleaning import filter_valid_date_partitions
from tripledger.operators.groups import GroupTable
from tripledger.schemas import OUTLIER_FLAGS, OUTLIER_MEASURES, STAGED_TRIP, TRIP_FIELDS
from tripledger.scratch import Store

# Names reserved by staging, which extra fields cannot use.
RESERVED_NAMES = (
    "",
    "line_id",
    *(name for name in STAGED_TRIP if name != "ingest_seq"),
)

# Maps the first character of a JSON value to its type; any other character starts a number.
JSON_TYPES = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def is_complete_data_file(file_name: Column) -> Column:
    """Check that a file name denotes a complete data file rather than a temporary file or copy."""
    return file_name.startswith("part-") & file_name.endswith(".jsonl.gz")


def filter_data_file_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from complete data files in valid date partitions, with `dt` cast to a date."""
    return filter_valid_date_partitions(lines).filter(
        is_complete_data_file(F.col("file_name"))
    )


def decode_lines(lines: DataFrame, verbatim: bool = True) -> DataFrame:
    """Parse each line into a `fields` map in source order, or null if the line is malformed.

    Strings are unquoted. Other values are kept as JSON text, exactly as written if `verbatim`.
    """
    if not verbatim:
        return (
            _parse_json_lines(lines)
            .withColumn("fields", deduplicate_fields(F.col("fields")))
            .drop("written")
        )
    values = F.zip_with(
        F.map_values("fields"),
        "written",
        lambda parsed, raw: F.when(~raw.substr(1, 1).isin('"', "n"), raw).otherwise(
            parsed
        ),
    )
    verbatim_df = _parse_json_lines(lines).withColumn("written", values)
    return verbatim_df.withColumn(
        "fields", deduplicate_fields(F.col("fields"), F.col("written"))
    ).drop("written")


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    text = F.col("json_text")
    return lines.withColumns(
        {"fields": parse_json_object(text), "written": extract_raw_json_values(text)}
    )


def deduplicate_fields(fields: Column, values: Column | None = None) -> Column:
    """Deduplicate map keys, keeping each key's first position and last value.

    If given, `values` replaces the map's values and must have one element per entry.
    """
    names = F.map_keys(fields)
    values = F.map_values(fields) if values is None else values
    distinct_names = F.array_distinct(names)

    def get_last_value(name: Column) -> Column:
        return F.element_at(
            values, -F.array_position(F.reverse(names), name).cast("int")
        )

    values_if_unique = F.when(F.size(distinct_names) == F.size(names), values)
    return F.map_from_arrays(
        distinct_names,
        values_if_unique.otherwise(F.transform(distinct_names, get_last_value)),
    )


def get_first_field(fields: Column, name: str) -> Column:
    """Return the value of the first field whose key, converted to snake case, equals `name`."""
    return fields[
        F.get(F.filter(F.map_keys(fields), lambda key: snake_case(key) == name), 0)
    ]


def explode_typed_fields(lines: DataFrame) -> DataFrame:
    """Return a row per `line_id` and top-level field: its raw name, position, type and value."""
    entries = F.zip_with(
        F.map_values("fields"),
        "written",
        lambda parsed, raw: F.struct(
            parsed.alias("text"), F.coalesce(raw, parsed, F.lit("null")).alias("json")
        ),
    )
    fields = F.posexplode(deduplicate_fields(F.col("fields"), entries))
    exploded_df = _parse_json_lines(lines).select(
        "*", fields.alias("field_no", "field_name", "value")
    )
    text = F.col("value.text")
    raw_json = F.col("value.json")
    json_type = F.col("json_type")
    type_cases = (
        F.when(raw_json.startswith(prefix), name) for prefix, name in JSON_TYPES.items()
    )
    return exploded_df.withColumn(
        "json_type", F.coalesce(*type_cases, F.lit("number"))
    ).select(
        "line_id",
        "field_name",
        "dt",
        "field_no",
        "json_type",
        F.when(json_type.isin("string", "boolean"), text).alias("text_value"),
        F.when(json_type == "number", raw_json.try_cast("double")).alias(
            "number_value"
        ),
        F.when(json_type.isin("array", "object"), raw_json).alias("nested_json"),
    )


def other_fields(fields: Column, known_names: Column) -> Column:
    """Return the map entries whose keys are not in `known_names`, or null if there are none."""
    names = F.array_except(F.map_keys(fields), known_names)
    return F.when(
        F.size(names) > 0,
        F.map_from_entries(
            F.transform(names, lambda name: F.struct(name, fields[name]))
        ),
    )


def align_fields(decoded_df: DataFrame, store: Store) -> DataFrame:
    """Project decoded lines to `dt`, `line_id`, string trip fields and two maps of other fields.

    `other_fields` holds non-null extra fields under snake-case names. `ignored_fields` holds,
    unchanged, fields with an unselected spelling or a reserved name. `sent` flags which measures
    appear anywhere in the line's date partition. `decoded_df` is evaluated multiple times.
    """
    lines = decoded_df.withColumn(
        "layout", F.struct("dt", F.xxhash64(F.map_keys("fields")))
    )
    entries = F.arrays_zip("read_as", F.map_entries("fields").alias("sent"))
    mapped_entries = F.transform(
        F.filter(entries, lambda entry: entry["read_as"].isNotNull()),
        lambda entry: F.struct(entry["read_as"], entry["sent"]["value"]),
    )
    ignored_entries = F.filter(entries, lambda entry: entry["read_as"].isNull())["sent"]
    mapped_df = (
        _build_field_mappings(lines, store)
        .attach_to(lines)
        .withColumn("read", F.map_from_entries(mapped_entries))
    )
    extra_fields = F.map_filter(
        "read", lambda name, value: ~name.isin(*TRIP_FIELDS) & value.isNotNull()
    )
    return mapped_df.select(
        "dt",
        "line_id",
        *(F.col("read")[field].alias(field) for field in TRIP_FIELDS),
        extra_fields.alias("other_fields"),
        F.map_from_entries(ignored_entries).alias("ignored_fields"),
        "sent",
    )


def _build_field_mappings(lines: DataFrame, store: Store) -> GroupTable:
    """Map each `layout` to its target field names (`read_as`) and its day's measures (`sent`).

    A layout is a list of field names on a given day. Most lines share a layout, so names are
    exploded per layout rather than per line.
    """
    layouts = lines.groupBy("layout", F.map_keys("fields").alias("names")).agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("load")
    )
    names = layouts.select(
        "*", "layout.dt", F.posexplode_outer("names").alias("place", "name")
    )
    names = store(
        names.drop("names").withColumn("snake_name", snake_case(F.col("name")))
    )
    snake_name = F.col("snake_name")

    first_spellings = names.groupBy("dt", snake_name).agg(
        F.min_by("name", F.struct("line_id", "place")).alias("first")
    )
    is_allowed = snake_name.isin(*TRIP_FIELDS) | ~snake_name.isin(*RESERVED_NAMES)
    target_name = F.when(
        is_allowed & (F.col("name") == F.col("first")), snake_name
    ).alias("read_as")
    mapping = F.when(F.col("place").isNotNull(), F.struct("place", target_name))
    mappings = (
        names.join(first_spellings, ["dt", "snake_name"], "left")
        .groupBy("dt", "layout", "load")
        .agg(F.sort_array(F.collect_list(mapping))["read_as"].alias("read_as"))
    )
    presence_flags = (
        F.bool_or(snake_name == measure).alias(measure) for measure in OUTLIER_MEASURES
    )
    daily_flags = names.groupBy("dt").agg(F.struct(*presence_flags).alias("sent"))
    # Safe to broadcast: three flags per calendar day, regardless of the line count.
    return GroupTable(
        mappings.join(F.broadcast(daily_flags), "dt").drop("dt"), "layout", store=store
    )


def nullify_flags_for_missing_measures(trips: DataFrame) -> DataFrame:
    """Set each outlier flag to null, rather than false, on days where its measure is absent."""
    flags = {
        flag: F.when(F.col("sent")[measure], F.col(flag))
        for flag, measure in zip(OUTLIER_FLAGS, OUTLIER_MEASURES)
    }
    return trips.withColumns(flags).drop("sent")
