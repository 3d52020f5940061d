"""Per-group operations that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.scratch import Store, materialize
from tripledger.session import get_max_shuffle_partitions
from tripledger.sources.files import observe_metrics

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
MergeableAggregate = tuple[Callable[[Column], Column], Column]

# Groups up to this size cannot cause a straggler task, however small the table.
SMALL_GROUP_ROWS = 100


def keep_first(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Deduplicate by `keys`, keeping the lowest `order`. `copies` holds each key's row count."""
    return _deduplicate(rows, keys, order, F.min_by)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Deduplicate by `keys`, keeping the highest `order`. `copies` holds each key's row count."""
    return _deduplicate(rows, keys, order, F.max_by)


def _deduplicate(
    rows: DataFrame, keys: Sequence[str], order: Column, agg_func: Callable
) -> DataFrame:
    """Deduplicate with partial aggregation, so each task shuffles only one row per key."""
    payload = F.struct(
        *(rows[f"`{name}`"] for name in rows.columns if name not in (*keys, "copies"))
    )
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(payload, order).alias("kept"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*keys, "kept.*", "copies")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group by `order`, with a 1-based row number in `place`.

    Spark applies the row-number limit in each task before the shuffle, so a large group shuffles
    no more rows than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


class GroupTable:
    """A materialized table with one row per group, for skew-aware joins back to the detail rows.

    The `load` column holds each group's row count. A group is hot if it exceeds a quarter of an
    average task's rows, so there are at most four per shuffle partition. Only hot groups are
    broadcast, which avoids shuffling their rows; all other rows are joined in a single shuffle.
    """

    def __init__(
        self,
        groups: DataFrame,
        key: str,
        load: str = "load",
        store: Store = materialize,
    ) -> None:
        groups, metrics = observe_metrics(groups, total=F.sum(load), most=F.max(load))
        self.key = key
        self.rows = store(groups)
        quarter_task_rows = (metrics.get["total"] or 0) // (
            4 * get_max_shuffle_partitions(groups.sparkSession)
        )
        skew_threshold = max(quarter_task_rows, SMALL_GROUP_ROWS)
        self.hot = (
            self.rows.filter(F.col(load) > skew_threshold)
            if (metrics.get["most"] or 0) > skew_threshold
            else None
        )

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join `rows` to their groups on the non-null join key.

        `rows` is evaluated twice if any group is hot.
        """
        if self.hot is None:
            return rows.join(self.rows, self.key, how)
        hot_groups = F.broadcast(self.hot)
        non_skewed_df = rows.join(hot_groups, self.key, "left_anti").join(
            self.rows, self.key, how
        )
        return non_skewed_df.unionByName(rows.join(hot_groups, self.key))


def with_group_totals(
    rows: DataFrame, key: str, store: Store = materialize, /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null `key`.

    `rows` is evaluated up to three times, so it should be materialized or cheap to compute.
    """
    groups = rows.groupBy(key).agg(
        F.count("*").alias("group_load"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return (
        GroupTable(groups, key, "group_load", store).attach_to(rows).drop("group_load")
    )
