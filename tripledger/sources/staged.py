"""The staging layer: date-partitioned Parquet, with each partition always overwritten in full."""

import hashlib
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from tripledger.schemas import Columns, to_ddl
from tripledger.sources.files import (
    DatePartitionedLayer,
    Folder,
    repartition_by_day,
    overwrite_partitions,
)


class StagedLayer(DatePartitionedLayer):
    """Typed, deduplicated trips that are ready to load."""

    def read(
        self,
        days: Sequence[date] | None = None,
        align_schema: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read `days` (default: all) in one scan with schema merging. Missing columns are null.

        At least one partition is required. If column types conflict, partitions are read
        separately and `align_schema` must cast each to common types.
        """
        days = self.days() if days is None else days
        try:
            return align_schema(self._scan(days))
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        dfs = (align_schema(self._scan([day])) for day in days)
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def read_as(self, columns: Columns) -> DataFrame:
        """Read all partitions with the given schema. The layer may be empty."""
        return self._load(
            self.spark.read.format("parquet").schema(to_ddl(columns)), self.days()
        ).select(*columns)

    def replace_days(self, trips_df: DataFrame) -> None:
        """Overwrite the partitions present in `trips_df`, committing only once all are computed."""
        overwrite_partitions(repartition_by_day(trips_df, "dt"), self.folder, "dt")

    def mark_own(self, days: Sequence[date]) -> None:
        """Mark partitions as staged by this library, which guarantees each key a fixed date."""
        for folder in map(self.day_folder, days):
            folder.mark(_ownership_marker_name(folder))

    def all_own(self, days: Sequence[date]) -> bool:
        """Return whether these partitions still contain exactly the files this library staged."""
        return all(
            (folder / _ownership_marker_name(folder)).exists()
            for folder in map(self.day_folder, days)
        )

    def mark_loaded(self, days: Sequence[date], target_table: str) -> None:
        """Mark partitions as loaded into `target_table`. Overwriting one clears its marker."""
        for folder in map(self.day_folder, days):
            if not (folder / _load_marker_name(target_table)).exists():
                folder.mark(_load_marker_name(target_table))

    def days_loaded(self, target_table: str) -> list[date]:
        """Return the dates of partitions unchanged since they were loaded into `target_table`."""
        return [
            day
            for day in self.days()
            if (self.day_folder(day) / _load_marker_name(target_table)).exists()
        ]

    def _scan(self, days: Sequence[date]) -> DataFrame:
        return self._load(
            self.spark.read.format("parquet").option("mergeSchema", True), days
        )


def _load_marker_name(target_table: str) -> str:
    return f"_loaded-{_digest(target_table)}"


def _ownership_marker_name(folder: Folder) -> str:
    return f"_own-{_digest(' '.join(folder.names('*.parquet')))}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
