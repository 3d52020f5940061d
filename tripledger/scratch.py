"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss, and gives the planner accurate size
statistics, so a later join broadcasts it only if it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripledger.session import is_local
from tripledger.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A function that writes a DataFrame and reads it back: `materialize` or `Workspace.store`.
Store = Callable[[DataFrame], DataFrame]


class ManagedFolder(Folder):
    """A newly created, uniquely named directory. This library deletes no other directories."""

    def __init__(self, parent: Folder, label: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Folder(spark, path)
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Folder(spark, tempfile.gettempdir())


def create_session_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty shared directory that is deleted when the application exits."""
    folder = ManagedFolder(get_shared_folder(spark), f"tripledger-{label}")
    folder.remove_at_exit()
    return folder


def write_and_reread(rows: DataFrame, folder: Folder, **options: str) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must not exist yet, and read the result back."""
    # Dictionary encoding slows writes considerably and does not pay off for short-lived files.
    rows.write.option("parquet.enable.dictionary", False).options(**options).parquet(
        folder.path
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` as Parquet that stays readable until the application exits."""
    return write_and_reread(
        rows, create_session_folder(rows.sparkSession, "table") / "rows"
    )


class Workspace:
    """Context manager for a job's intermediate tables. Remaining tables are deleted on exit.

    `options` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, **options: str) -> None:
        self.spark = spark
        self._options = options
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize `rows`, which may belong to another session."""
        folder = ManagedFolder(get_shared_folder(self.spark), "tripledger-spool")
        try:
            table = write_and_reread(rows, folder / "rows", **self._options)
        except BaseException:
            folder.remove()
            raise
        self._folders[table] = folder
        return table

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's `rows`, then delete the `table` they derive from."""
        new_table = self.store(rows)
        self.free(table)
        return new_table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store` without waiting for the context to exit."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def materialize_temporarily(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit. `reader` may be another session."""
    with Workspace(reader or rows.sparkSession) as workspace:
        yield workspace.store(rows)
