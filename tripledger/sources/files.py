"""Directory listings and marker files on any Hadoop-compatible file system."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

PARTITION_PREFIX = "dt="

# Keys and IDs are hex strings. Spark's default codec cannot compress them; zstd halves their size.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Optional flag column, true for rows that are already clustered by date and need no shuffle.
SKIP_SHUFFLE_COLUMN = "_settled_in_task"
# Files with fewer rows than this are considered too small.
SMALL_FILE_ROWS = 1000


class Folder:
    """A directory path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._filesystem.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._location)

    def create(self) -> "Folder":
        self._filesystem.mkdirs(self._location)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def names_by_size(self, pattern: str) -> list[str]:
        """Like `names`, but sort by ascending file size."""
        files = (
            (entry.getLen(), entry.getPath().getName())
            for entry in self._entries(pattern)
        )
        return [name for _, name in sorted(files)]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._entries(pattern))

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._filesystem.create((self / name)._location, False).close()

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to another directory on the same file system by renaming it."""
        if not self._filesystem.rename(
            (self / name)._location, (target / name)._location
        ):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    @cached_property
    def _location(self) -> JavaObject:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _filesystem(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entries(self, pattern: str) -> Sequence[JavaObject]:
        if not self.exists():
            return []
        return self._filesystem.listStatus(
            self._location, self._hadoop("GlobFilter")(pattern)
        )

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class DatePartitionedLayer:
    """A data lake layer with one `dt=YYYY-MM-DD` partition per day."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.spark = folder.spark

    def days(self) -> list[date]:
        """Return the partition dates in ascending order, ignoring invalid dates."""
        return parse_partition_dates(
            name.removeprefix(PARTITION_PREFIX)
            for name in self.folder.names(f"{PARTITION_PREFIX}*")
        )

    def day_folder(self, day: date) -> Folder:
        return self.folder / f"{PARTITION_PREFIX}{day}"

    def _load(self, reader: DataFrameReader, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing files in the others."""
        paths = [self.day_folder(day).path for day in days]
        return (reader.option("basePath", self.folder.path) if paths else reader).load(
            paths
        )


def parse_partition_dates(partition_values: Iterable[str]) -> list[date]:
    """Parse partition values into sorted dates, skipping any that are not a valid `YYYY-MM-DD`."""
    return sorted(filter(None, map(_parse_iso_date, partition_values)))


def _parse_iso_date(label: str) -> date | None:
    try:
        day = date.fromisoformat(label)
    except ValueError:
        return None
    return day if day.isoformat() == label else None


def repartition_by_day(rows: DataFrame, date_col: str) -> DataFrame:
    """Rebalance by date before a write, so small partitions get one file and large ones get many.

    Rows flagged with `SKIP_SHUFFLE_COLUMN` bypass the shuffle, and the flag column is dropped.
    """
    if SKIP_SHUFFLE_COLUMN not in rows.columns:
        return rows.hint("rebalance", date_col)
    skip_shuffle = F.col(SKIP_SHUFFLE_COLUMN).eqNullSafe(True)
    return (
        rows.filter(skip_shuffle)
        .union(rows.filter(~skip_shuffle).hint("rebalance", date_col))
        .drop(SKIP_SHUFFLE_COLUMN)
    )


def mark_if_clustered(rows: DataFrame, date_col: str) -> DataFrame:
    """Add `SKIP_SHUFFLE_COLUMN` if a scan is clustered by date well enough to avoid small files.

    Triggers a job that reads `date_col`.
    """
    counts_df = rows.groupBy(F.spark_partition_id(), date_col).count()
    avg_rows = counts_df.agg(F.avg("count")).first()[0] or 0
    return (
        rows
        if avg_rows < SMALL_FILE_ROWS
        else rows.withColumn(SKIP_SHUFFLE_COLUMN, F.lit(True))
    )


def overwrite_partitions(rows: DataFrame, folder: Folder, *partition_cols: str) -> None:
    """Write partitioned Parquet, overwriting only the partitions present in `rows`."""
    writer = rows.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**ZSTD_OPTIONS).parquet(folder.path, mode="overwrite")


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to compute during the next write, avoiding a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )
