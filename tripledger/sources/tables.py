"""Warehouse tables: Parquet tables in the Spark catalog, updated by date partition.

Each table is external and stored in a warehouse folder. A session without a persistent
metastore re-registers tables from the existing files. Concurrent writers are not supported.
"""

import hashlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import is_in_dates
from tripledger.functions.keys import compact_key_hash
from tripledger.operators.places import PLACE, anti_join_by_location, with_row_location
from tripledger.schemas import KEY, Columns, to_ddl
from tripledger.scratch import ManagedFolder, Workspace
from tripledger.sources.files import (
    ZSTD_OPTIONS,
    SKIP_SHUFFLE_COLUMN,
    Folder,
    repartition_by_day,
    observe_metrics,
)

DATE_COLUMN = "trip_date"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Row version: the staging sequence number, if one was assigned, and the staging partition date.
VERSION_COLUMNS: Columns = {"stage_seq": "bigint", "stage_dt": "date"}

# Broadcasting this many key hashes takes about 20 MB.
MAX_BROADCAST_KEY_HASHES = 250_000

# None represents the null partition. Size is bounded by the calendar, not by data volume.
Dates = Collection[date | None]


class Warehouse:
    """A catalog database and its folder. The default name is derived from the folder path."""

    def __init__(self, folder: Folder, database: str | None = None) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.database = (
            database or f"trips_{hashlib.sha256(folder.path.encode()).hexdigest()[:12]}"
        )

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.folder.uri)}"
        )


class Table:
    """An unpartitioned table, created on first use. Missing columns are added to its schema."""

    _layout = ""
    # Internal columns that are stored in the table but excluded from `read`.
    _hidden: Columns = {}

    def __init__(self, warehouse: Warehouse, name: str, columns: Columns) -> None:
        self.spark = warehouse.spark
        self.name = f"`{warehouse.database}`.`{name}`"
        self.folder = warehouse.folder / name
        if not self.spark.catalog.tableExists(self.name):
            warehouse.create()
            self._register({**columns, **self._hidden})
        existing_columns = dict(self.spark.table(self.name).dtypes)
        if missing_columns := _exclude_columns(
            {**columns, **self._hidden}, existing_columns
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing_columns)})"
            )
        self.added_columns = _exclude_columns(columns, existing_columns)
        self.columns = {**columns, **_exclude_columns(existing_columns, self._hidden)}

    def read(self) -> DataFrame:
        """Read the declared columns in order, followed by any other non-internal columns."""
        return self.spark.table(self.name).select(*self.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents."""
        self._insert(self._complete(df))

    def _register(self, columns: Columns) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)}) USING parquet {self._layout} "
            f"LOCATION {_quote_sql_string(self.folder.create().uri)}"
        )

    def _complete(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Align `df` to the table schema, null-filling missing columns and keeping any `extra_columns`."""
        input_columns = set(df.columns)
        return df.select(
            *(
                (
                    F.col(name)
                    if name in input_columns
                    else F.lit(None).cast(dtype).alias(name)
                )
                for name, dtype in self.spark.table(self.name).dtypes
            ),
            *(name for name in extra_columns if name in input_columns),
        )

    def _insert(self, df: DataFrame) -> None:
        df.write.insertInto(self.name, overwrite=True)


class DatePartitionedTable(Table):
    """A table partitioned by `trip_date`, so that updates rewrite only the affected partitions."""

    _codec = ", ".join(f"'{name}' '{value}'" for name, value in ZSTD_OPTIONS.items())
    _layout = f"OPTIONS (partitionOverwriteMode 'dynamic', {_codec}) PARTITIONED BY ({DATE_COLUMN})"

    def __init__(self, warehouse: Warehouse, name: str, columns: Columns) -> None:
        super().__init__(warehouse, name, columns)
        self._pending = warehouse.folder / "_pending" / name
        self._finish_pending()

    def dates(self) -> set[date | None]:
        """Return the partition dates that contain rows."""
        return _list_partition_dates(self.folder)

    def read_dates(self, dates: Dates) -> DataFrame:
        return self.read().filter(is_in_dates(DATE_COLUMN, dates))

    def mark_seen(self, dates: Dates, job: str) -> None:
        """Mark the current contents of these partitions as processed by `job`."""
        for folder in map(self._date_folder, self.dates().intersection(dates)):
            marker = _processed_marker_name(folder, job)
            if not (folder / marker).exists():
                folder.mark(marker)

    def dates_seen(self, job: str) -> set[date | None]:
        """Return the dates of partitions that are unchanged since `job` processed them."""
        folders = {day: self._date_folder(day) for day in self.dates()}
        return {
            day
            for day, folder in folders.items()
            if (folder / _processed_marker_name(folder, job)).exists()
        }

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents. Existing rows remain until all new rows are computed."""
        self.replace_dates(df, self.dates())

    def replace_dates(self, df: DataFrame, dates: Dates = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `dates`."""
        df = repartition_by_day(self._complete(df, SKIP_SHUFFLE_COLUMN), DATE_COLUMN)
        df, metrics = observe_metrics(
            df, dates=_collect_partition_values(F.col(DATE_COLUMN))
        )
        self._insert(df)
        null_literals = ", ".join("NULL" for name in df.columns if name != DATE_COLUMN)
        for day in set(dates) - _parse_partition_values(metrics.get["dates"]):
            partition_value = f"'{day}'" if day else "NULL"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({DATE_COLUMN} = {partition_value}) "
                f"SELECT {null_literals} WHERE false"
            )

    def revise(self, df: DataFrame, keys: Sequence[str]) -> set[date | None]:
        """Upsert rows by `keys`, which are unique within a date, and return the affected dates."""
        dates = {row[0] for row in df.select(DATE_COLUMN).distinct().collect()}
        self.exchange(dates, [DATE_COLUMN, *keys], outgoing=df, incoming=df)
        return dates

    def exchange(
        self,
        dates: Dates,
        keys: Sequence[str],
        outgoing: DataFrame,
        incoming: DataFrame,
    ) -> None:
        """Within `dates`, delete the rows that match `outgoing` on `keys` and insert `incoming`."""
        self._finish_pending()
        if self.dates().isdisjoint(dates):
            self.replace_dates(incoming)
        else:
            self._rewrite(
                dates,
                _null_safe_anti_join(self._stored_on(dates), outgoing, keys),
                incoming,
            )

    def _rewrite(
        self, dates: Dates, retained_df: DataFrame, incoming: DataFrame
    ) -> None:
        """Rewrite the partitions for `dates` with the union of `retained_df` and `incoming`.

        Spark replaces partitions one at a time, so a failure partway through could lose data.
        The new partitions are therefore written to a pending folder first. If publishing fails,
        the next job that opens the table completes it.
        """
        merged_df = retained_df.unionByName(
            self._complete(incoming, SKIP_SHUFFLE_COLUMN), allowMissingColumns=True
        )
        output_df = repartition_by_day(merged_df, DATE_COLUMN)
        change_folder = ManagedFolder(self._pending, "change")
        try:
            output_df.write.options(**ZSTD_OPTIONS).partitionBy(DATE_COLUMN).parquet(
                (change_folder / "rows").path
            )
        except Exception:
            change_folder.remove()
            raise
        for day in self.dates().intersection(dates) - _list_partition_dates(
            change_folder / "rows"
        ):
            (change_folder / "emptied").mark(str(day or NULL_PARTITION))
        change_folder.mark("ready")
        self._publish(change_folder)
        change_folder.remove()

    def _date_folder(self, day: date | None) -> Folder:
        return self.folder / f"{DATE_COLUMN}={day or NULL_PARTITION}"

    def _stored_on(self, dates: Dates) -> DataFrame:
        return self.spark.table(self.name).filter(is_in_dates(DATE_COLUMN, dates))

    def _finish_pending(self) -> None:
        """Publish any changes that an interrupted job marked ready but did not finish publishing."""
        for change_folder in (self._pending / name for name in self._pending.names()):
            if change_folder.names("{ready,published}") == ["ready"]:
                self._publish(change_folder)

    def _publish(self, change_folder: Folder) -> None:
        """Overwrite each partition with its smallest new file, then move in the remaining files.

        At most one file per partition is written twice, regardless of partition size.
        """
        data_folder = change_folder / "rows"
        files = {
            partition: (data_folder / partition).names_by_size("part-*")
            for partition in data_folder.names(f"{DATE_COLUMN}=*")
        }
        if not (change_folder / "overwritten").exists():
            reader = self.spark.read.schema(self.spark.table(self.name).schema)
            smallest_files = [
                (data_folder / partition / names[0]).path
                for partition, names in files.items()
            ]
            dates_to_truncate = _parse_partition_values(
                (change_folder / "emptied").names()
            )
            self.replace_dates(
                reader.option("basePath", data_folder.path).parquet(*smallest_files),
                dates_to_truncate,
            )
            change_folder.mark("overwritten")
        for partition, names in files.items():
            for name in names[1:]:
                (data_folder / partition).move(name, self.folder / partition)
        self.spark.catalog.refreshTable(self.name)
        change_folder.mark("published")

    def _register(self, columns: Columns) -> None:
        """Register the table, recovering the schema and partitions from any existing files."""
        if not self.dates():
            super()._register(columns)
            return
        existing_df = self.spark.read.option("mergeSchema", True).parquet(
            self.folder.path
        )
        super()._register({**dict(existing_df.dtypes), DATE_COLUMN: "date"})
        self.spark.catalog.recoverPartitions(self.name)


@dataclass(frozen=True)
class UpsertResult:
    """The number of inserted keys, and the old and new partition dates of all upserted keys."""

    inserted: int
    dates: frozenset[date | None] = frozenset()


class TripsTable(DatePartitionedTable):
    """A table with one row per business key, with row versions tracked in `VERSION_COLUMNS`."""

    _hidden = VERSION_COLUMNS

    @property
    def address(self) -> str:
        return self.folder.uri

    def is_empty(self) -> bool:
        return not self.dates()

    def versions_from(self, stage_dates: Collection[date]) -> DataFrame:
        """Return the key and `VERSION_COLUMNS` of rows loaded from the given staging partitions."""
        return (
            self.spark.table(self.name)
            .filter(is_in_dates("stage_dt", stage_dates))
            .select(KEY, *VERSION_COLUMNS)
        )

    def upsert(
        self,
        trips: DataFrame,
        keys_may_change_date: bool = True,
        superseded: Collection[date] | None = None,
    ) -> UpsertResult:
        """Insert rows with new keys and fully replace rows with existing keys.

        `trips` must have one row per key. It is read several times, so it should be a file scan.

        Keys staged by this library include the start time, so their date never changes. If
        `keys_may_change_date` is false for this and all previous upserts into the table, only
        the partitions present in `trips` are scanned.

        If `superseded` is given, an existing row is replaced only if the incoming version is
        higher or the existing row was loaded from one of those staging partitions.
        """
        self._finish_pending()
        full_scan_marker = self._pending / "moving-keys"
        if keys_may_change_date:
            full_scan_marker.create()
        incoming_counts = dict(trips.groupBy(DATE_COLUMN).count().collect())
        dates_to_scan = (
            self.dates()
            if full_scan_marker.exists()
            else self.dates() & set(incoming_counts)
        )
        if not dates_to_scan:
            self.replace_dates(trips)
            return UpsertResult(
                sum(incoming_counts.values()), frozenset(incoming_counts)
            )

        matched_df, metrics = observe_metrics(
            self._known_keys(trips, dates_to_scan, superseded),
            keys=F.count("*"),
            outdated=F.count_if("outdated"),
            dates=_collect_partition_values(F.col(DATE_COLUMN)),
        )
        with Workspace(self.spark) as workspace:
            stale_key_hash = F.when(F.col("outdated"), F.col("tag")).alias("tag")
            matched_df = workspace.store(
                matched_df.select(*PLACE, "outdated", stale_key_hash)
            )
            affected_dates = frozenset(incoming_counts) | _parse_partition_values(
                metrics.get["dates"]
            )
            if metrics.get["outdated"]:
                stale_hashes_df = matched_df.filter("outdated").select("tag")
                trips = _anti_join_key_hashes(
                    trips, stale_hashes_df, metrics.get["outdated"]
                )
            existing_df = with_row_location(self._stored_on(affected_dates))
            retained_df = anti_join_by_location(
                existing_df, matched_df.filter("NOT outdated"), workspace.store
            )
            self._rewrite(affected_dates, retained_df.drop(*PLACE), trips)
        return UpsertResult(
            sum(incoming_counts.values()) - metrics.get["keys"], affected_dates
        )

    def _known_keys(
        self, trips: DataFrame, dates: Dates, superseded: Collection[date] | None
    ) -> DataFrame:
        """Look up the existing rows that match `trips` in a single join.

        Return each match's key hash, date and row location, and whether the incoming row is `outdated`.
        """
        key_hash = _null_safe_key_hash().alias("tag")
        incoming_df = self._complete(trips).select(
            key_hash, F.struct(*VERSION_COLUMNS).alias("version")
        )
        is_stale = F.lit(False)
        if superseded is not None:
            is_stale = (F.col("version") <= F.struct(*VERSION_COLUMNS)) & ~is_in_dates(
                "stage_dt", superseded
            )
        existing_df = with_row_location(self._stored_on(dates)).select(
            key_hash, DATE_COLUMN, *PLACE, *VERSION_COLUMNS
        )
        return existing_df.join(incoming_df, "tag").select(
            "tag", DATE_COLUMN, *PLACE, is_stale.alias("outdated")
        )


def _null_safe_key_hash() -> Column:
    """Return `compact_key_hash`, or empty bytes for a null key."""
    return F.coalesce(compact_key_hash(), F.lit(b""))


def _anti_join_key_hashes(
    trips: DataFrame, hashes_df: DataFrame, hash_count: int
) -> DataFrame:
    """Drop trips whose key hash is in `hashes_df`, broadcasting it if it is small enough.

    Otherwise, drop `SKIP_SHUFFLE_COLUMN` too, because a shuffle join invalidates it.
    """
    join_condition = _null_safe_key_hash() == F.col("tag")
    if hash_count <= MAX_BROADCAST_KEY_HASHES:
        return trips.join(F.broadcast(hashes_df), join_condition, "left_anti")
    return trips.join(hashes_df, join_condition, "left_anti").drop(SKIP_SHUFFLE_COLUMN)


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left anti join on `keys` using null-safe equality."""
    right_keys_df = right_df.select(*(F.col(key).alias(f"other_{key}") for key in keys))
    join_conditions = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return left_df.join(right_keys_df, join_conditions, "left_anti")


def _exclude_columns(columns: Columns, excluded: Collection[str]) -> Columns:
    return {name: dtype for name, dtype in columns.items() if name not in excluded}


def _processed_marker_name(folder: Folder, job: str) -> str:
    """Build a marker name from the job name and the partition's data file count.

    Overwriting a partition deletes its markers. A file added by another tool changes the count,
    which invalidates them.
    """
    return f"_seen-{job}-{folder.count('[^_.]*')}"


def _list_partition_dates(folder: Folder) -> set[date | None]:
    return {
        _parse_partition_value(name.partition("=")[2])
        for name in folder.names(f"{DATE_COLUMN}=*")
    }


def _collect_partition_values(date_col: Column) -> Column:
    """Aggregate distinct partition values. Nulls map to `NULL_PARTITION`, as `collect_set` skips them."""
    return F.collect_set(F.coalesce(date_col.cast("string"), F.lit(NULL_PARTITION)))


def _parse_partition_values(values: Collection[str]) -> set[date | None]:
    return set(map(_parse_partition_value, values))


def _parse_partition_value(label: str) -> date | None:
    return None if label == NULL_PARTITION else date.fromisoformat(label)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
