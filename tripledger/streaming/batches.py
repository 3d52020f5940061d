"""Shared streaming utilities: input sources, micro-batch processing and deduplication."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.schemas import Columns, to_ddl
from tripledger.scratch import Store, materialize_temporarily
from tripledger.sources.files import (
    DatePartitionedLayer,
    Folder,
    repartition_by_day,
    observe_metrics,
    overwrite_partitions,
)


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint folder on shared storage and its trigger interval.

    `every` is an interval such as `1 minute`. If omitted, the stream processes all available
    input and stops.
    """

    folder: Folder
    every: str | None = None

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows and its ID to `batch_handler`.

        Each batch is materialized first, so the handler can read it repeatedly without
        re-executing the stream's stateful operators.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with materialize_temporarily(
                batch_df, reader=stream_df.sparkSession
            ) as materialized_df:
                batch_handler(materialized_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.folder.path).start()

    def is_replay(self, batch_id: int) -> bool:
        """Record an attempt and return whether this batch was attempted before.

        If so, some or all of its output may already have been written.
        """
        attempt_marker = self.folder / "attempts" / str(batch_id)
        if attempt_marker.exists():
            return True
        attempt_marker.create()
        return False


def read_parquet_stream(
    source_folder: Folder, columns: Columns, **options: str
) -> DataFrame:
    """Read Parquet files as a stream. Use `options` such as `maxBytesPerTrigger` to limit batch size."""
    return (
        source_folder.spark.readStream.schema(to_ddl(columns))
        .options(**options)
        .parquet(source_folder.create().path)
    )


class ProcessedKeyStore(DatePartitionedLayer):
    """The keys a stream has processed, plus any other `columns`, partitioned by date and batch.

    Each key belongs to a single date, so a batch is checked only against its own date partitions.
    Unlike Spark's streaming deduplication, which shuffles every row, this deduplicates hot keys
    within each task before the shuffle and accumulates no state on the executors.
    """

    def __init__(self, folder: Folder, key: str, columns: Columns) -> None:
        super().__init__(folder)
        self.key = key
        self.columns = {**columns, "dt": "date", "batch": "bigint"}

    def read(self, dates: Collection[date]) -> DataFrame:
        reader = self.spark.read.format("parquet").schema(to_ddl(self.columns))
        return self._load(reader, set(dates).intersection(self.days()))

    def admit(
        self, batch_df: DataFrame, batch_id: int, materialize: Store
    ) -> tuple[DataFrame, list[date]]:
        """Record and return one row per key not seen in earlier batches, along with their `dt` dates.

        A replayed batch returns the same rows and overwrites its own entries.
        """
        deduplicated_df, metrics = observe_metrics(
            batch_df.dropDuplicates([self.key]), days=F.collect_set("dt")
        )
        deduplicated_df = materialize(deduplicated_df)
        processed_keys_df = (
            self.read(metrics.get["days"])
            .filter(F.col("batch") < batch_id)
            .select(self.key)
        )
        new_df = deduplicated_df.join(processed_keys_df, self.key, "left_anti")
        new_df, metrics = observe_metrics(new_df, days=F.collect_set("dt"))
        new_df = materialize(new_df)
        entries_df = new_df.withColumn("batch", F.lit(batch_id)).select(*self.columns)
        overwrite_partitions(
            repartition_by_day(entries_df, "dt"), self.folder, "dt", "batch"
        )
        return new_df, sorted(metrics.get["days"])
