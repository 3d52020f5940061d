"""The raw layer: append-only, date-partitioned gzip JSON Lines with source fields unmodified.

This library ends each line it writes with integer ingestion metadata fields, starting with the
arrival sequence number `ingest_seq`. Lines from external writers have none but are still readable.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from tripledger.functions.dates import from_micros, null_if_after
from tripledger.functions.parsing import JSON_STRING_PATTERN, parse_timestamp
from tripledger.operators.ordering import (
    IDS_PER_PARTITION,
    with_row_index,
    with_increasing_id,
)
from tripledger.schemas import RAW_LINE, RAW_TRIP, START, TRIP_FIELDS, Columns, to_ddl
from tripledger.session import get_max_shuffle_partitions, use_small_splits
from tripledger.sources.files import (
    PARTITION_PREFIX,
    DatePartitionedLayer,
    Folder,
    repartition_by_day,
    parse_partition_dates,
    observe_metrics,
)

# Spark's JSON writer produces `.json.gz` and its text writer `.txt.gz`; external writers use
# `.jsonl.gz`. Anything else is not a completed data file.
DATA_FILE_GLOB = "part-*.{json,jsonl,txt}.gz"
LINE_FILE_GLOB = "part-*.{jsonl,txt}.gz"
LINES_PER_FILE = 1_000_000
# The default compression level takes over 50% longer to write files that are a sixth smaller.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

METADATA_FIELDS = (
    "ingest_seq",
    "ingest_batch",
    "record_id",
    "pull_id",
    "page_no",
    "row_no",
    "copies",
)
_EXTRA_METADATA_PATTERN = rf',"(?:{"|".join(METADATA_FIELDS[2:])})":(?:-?\d++|null)'
_METADATA_PATTERN = (
    rf'"ingest_seq":-?\d++,"ingest_batch":-?\d++(?:{_EXTRA_METADATA_PATTERN})*+\}}\z'
)
# Matches a line with exactly the trip fields, each a string or null, followed by the metadata.
_DECLARED_RECORD_PATTERN = (
    r"^\{"
    + "".join(f'"{name}":(?:null|{JSON_STRING_PATTERN}),' for name in TRIP_FIELDS)
    + _METADATA_PATTERN
)
MIN_LINE_ID = -(2**62)

# Schema for Spark's text reader, with the partition column kept as a string.
_TEXT_SCHEMA = "value string, dt string"


@dataclass(frozen=True)
class LandingResult:
    """Summary of one batch written to the raw layer."""

    rows: int
    days: list[date]
    latest_start: datetime | None


class RawLayer(DatePartitionedLayer):
    """Date-partitioned JSON Lines with the schema declared in `columns`.

    Gzip files are not splittable, so each is limited to `lines_per_file` lines.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns = RAW_TRIP,
        lines_per_file: int = LINES_PER_FILE,
    ) -> None:
        super().__init__(folder)
        self.columns = columns
        self.lines_per_file = lines_per_file

    def file_count(self, day: date, pattern: str = DATA_FILE_GLOB) -> int:
        return self.day_folder(day).count(pattern)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the declared columns for `days` (default: all). A malformed line fails the job."""
        reader = (
            self.spark.read.format("json")
            .schema(to_ddl(self.columns))
            .option("mode", "FAILFAST")
        )
        return self._scan(reader, days)

    def read_checked(self, days: Sequence[date]) -> DataFrame:
        """Like `read`, but add a `declared` flag for lines that the schema fully captures."""
        lines_df = self._scan(self.spark.read.format("text").schema(_TEXT_SCHEMA), days)
        schema = to_ddl(
            {name: dtype for name, dtype in self.columns.items() if name != "dt"}
        )
        matches_schema = (
            F.col("value").rlike(_DECLARED_RECORD_PATTERN).alias("declared")
        )
        parsed_df = lines_df.select(
            "dt", matches_schema, F.from_json("value", schema).alias("row")
        )
        return parsed_df.select("dt", "declared", "row.*")

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the `dt` of each incoming line. `options` can limit the micro-batch size."""
        reader = self.spark.readStream.format("text").schema(_TEXT_SCHEMA)
        configured_reader = reader.options(pathGlobFilter=DATA_FILE_GLOB, **options)
        return configured_reader.load(self.folder.create().path).select("dt")

    def read_lines(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read unparsed source lines with their metadata (`stamps`) and arrival order (`line_id`).

        `line_id` is `ingest_seq` when present. Lines from external writers sort first, by file
        name and then line position, which the scan preserves because gzip is not splittable.
        """
        path = F.col("_metadata.file_path").alias("path")
        file_reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = with_row_index(
            self._scan(file_reader, days).select(path), ["path"], "file_no"
        )
        metadata_schema = to_ddl(dict.fromkeys(METADATA_FIELDS, "bigint"))
        if files_df.isEmpty():
            return self.spark.createDataFrame(
                [], f"{to_ddl(RAW_LINE)}, stamps struct<{metadata_schema}>"
            )
        lines_df = self._scan(
            self.spark.read.format("text").schema(_TEXT_SCHEMA), days
        ).select(
            "*",
            path,
            "_metadata.file_name",
            (F.monotonically_increasing_id() % IDS_PER_PARTITION).alias("line_no"),
            F.regexp_extract("value", _METADATA_PATTERN, 0).alias("stamp"),
        )
        has_metadata = F.col("stamp") != ""
        metadata = F.from_json(F.concat(F.lit("{"), "stamp"), metadata_schema)
        payload = F.rtrim(
            F.left("value", F.length("value") - F.length("stamp")), F.lit(",")
        )
        fallback_id = (
            F.col("file_no") * IDS_PER_PARTITION + F.col("line_no") + MIN_LINE_ID
        )
        return (
            lines_df.join(files_df, "path")
            .withColumn("stamps", F.when(has_metadata, metadata))
            .select(
                F.coalesce("stamps.ingest_seq", fallback_id).alias("line_id"),
                "file_name",
                F.coalesce(
                    F.when(has_metadata, F.concat(payload, F.lit("}"))), "value"
                ).alias("json_text"),
                "dt",
                "stamps",
            )
        )

    def append(self, df: DataFrame) -> list[date]:
        """Append rows that already have `dt` and metadata columns, and return the dates written.

        The payload is either the remaining columns or one valid JSON object in `json_text`.
        """
        partition_values = F.collect_set(F.col("dt").cast("string"))
        df, observation = observe_metrics(
            repartition_by_day(df, "dt"), folders=partition_values
        )
        self._write(df)
        return parse_partition_dates(observation.get["folders"])

    def restore(self, lines_df: DataFrame) -> None:
        """Populate an empty layer from `json_text` in `line_id` order, without adding metadata.

        Malformed lines are written too.
        """
        sorted_df = lines_df.repartitionByRange("dt", "line_id").sortWithinPartitions(
            "dt", "line_id"
        )
        self._save(sorted_df.select(_to_single_line(F.col("json_text")), "dt"), "text")

    def land(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        cutoff: datetime | None = None,
        scanned: bool = False,
    ) -> LandingResult:
        """Append records partitioned by the UTC date of their start time, which must be parseable.

        Each record gets the next `ingest_batch` and an `ingest_seq` that exceeds all earlier ones
        and increases with `order_by` within a day. `order_by` may also include `start`, the parsed
        start time. The reported `latest_start` ignores times after `cutoff`. For `scanned`, see
        `with_increasing_id`.
        """
        batch_id, first_seq = self._reserve_batch()
        parsed_df = df.withColumn("start", parse_timestamp(F.col(START)))
        dated_df = parsed_df.withColumn("dt", F.to_date("start"))
        batch_df = (
            with_increasing_id(dated_df, ["dt", *order_by], "ingest_seq", scanned)
            .withColumn("ingest_seq", F.col("ingest_seq") + first_seq)
            .withColumn("ingest_batch", F.lit(batch_id))
        )
        batch_df, observation = observe_metrics(
            batch_df,
            rows=F.count("*"),
            days=F.collect_set("dt"),
            latest_start=F.unix_micros(F.max(null_if_after(F.col("start"), cutoff))),
            next_seq=F.max("ingest_seq") + 1,
        )
        self._write(batch_df.drop("start"))
        metrics = observation.get
        self._batches.mark(f"{batch_id}-{metrics['next_seq'] or first_seq}-used")
        return LandingResult(
            metrics["rows"],
            sorted(metrics["days"]),
            from_micros(metrics["latest_start"]),
        )

    @property
    def _batches(self) -> Folder:
        return self.folder / "_batches"

    def _reserve_batch(self) -> tuple[int, int]:
        """Reserve a sequence range and return the next batch ID and its first sequence number.

        Marker files record a batch's reserved upper bound before the write and its actual upper
        bound afterwards, so sequence numbers from an interrupted run are never reused.
        """
        markers = [
            tuple(map(int, name.split("-")[:2])) for name in self._batches.names()
        ]
        if markers:
            last_batch_id = max(batch_id for batch_id, _ in markers)
            first_seq = min(
                end_seq for batch_id, end_seq in markers if batch_id == last_batch_id
            )
        else:
            last_batch_id, first_seq = self._last_stamps()
        end_seq = first_seq + get_max_shuffle_partitions(self.spark) * IDS_PER_PARTITION
        self._batches.mark(f"{last_batch_id + 1}-{end_seq}-reserved")
        return last_batch_id + 1, first_seq

    def _last_stamps(self) -> tuple[int, int]:
        """Recover the last batch ID and next sequence number from a layer without batch markers."""
        if not self.folder.count(f"{PARTITION_PREFIX}*"):
            return 0, 0
        metadata_df = self.read_lines().select("stamps.*")
        batch_id, next_seq = metadata_df.agg(
            F.max("ingest_batch"), F.max("ingest_seq") + 1
        ).first()
        return max(batch_id or 0, 0), max(next_seq or 0, 0)

    def _scan(self, reader: DataFrameReader, days: Sequence[date] | None) -> DataFrame:
        reader = reader.option("pathGlobFilter", DATA_FILE_GLOB)
        if days is not None or not self.folder.exists():
            return self._load(reader, days or [])
        df = reader.load(self.folder.path)
        # Spark writes an empty `dt` to the default partition, which is read back as null.
        return df.fillna({"dt": ""}) if "dt" in df.columns else df

    def _write(self, df: DataFrame) -> None:
        metadata_cols = [name for name in METADATA_FIELDS if name in df.columns]
        if "json_text" in df.columns:
            json_parts = [_to_single_line(F.col("json_text"))]
        else:
            known_cols = {*TRIP_FIELDS, *METADATA_FIELDS, "other_fields", "dt"}
            payload_cols = [name for name in TRIP_FIELDS if name in df.columns]
            payload_cols += [
                f"`{name}`" for name in df.columns if name not in known_cols
            ]
            if "other_fields" not in df.columns:
                return self._save(
                    df.select(*payload_cols, *metadata_cols, "dt"), "json"
                )
            record_json = F.to_json(
                F.struct(*payload_cols), {"ignoreNullFields": "false"}
            )
            json_parts = [record_json, F.to_json("other_fields")]
        self._save(
            df.select(
                _merge_json_objects(*json_parts, F.to_json(F.struct(*metadata_cols))),
                "dt",
            ),
            "text",
        )

    def _save(self, df: DataFrame, file_format: str) -> None:
        writer = df.write.partitionBy("dt").options(
            maxRecordsPerFile=self.lines_per_file,
            ignoreNullFields=False,
            **GZIP_OPTIONS,
        )
        with use_small_splits(self.spark):
            writer.save(self.folder.path, file_format, mode="append")


def _to_single_line(text: Column) -> Column:
    """Replace line breaks with tabs without changing whether the JSON is valid.

    Both are whitespace between JSON tokens and invalid inside a string.
    """
    return F.regexp_replace(text, r"[\r\n]", "\t").alias("value")


def _merge_json_objects(*objects: Column) -> Column:
    """Merge JSON objects into one, preserving their members verbatim."""
    trimmed = (F.btrim(text, F.lit(" \t")) for text in objects)
    members = (
        F.btrim(text.substr(F.lit(2), F.length(text) - 2), F.lit(" \t"))
        for text in trimmed
    )
    joined_members = F.array_join(F.array_remove(F.array(*members), ""), ",")
    return F.concat(F.lit("{"), joined_members, F.lit("}")).alias("value")
