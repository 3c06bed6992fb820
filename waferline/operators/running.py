"""Running totals, forward fills and lags over groups too large for one window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.operators.joins import drop_null_rows
from waferline.scratch import materialize

NamedColumns = Mapping[str, Column] | None


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    *,
    totals: NamedColumns = None,
    latest: NamedColumns = None,
    previous: NamedColumns = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running window columns for each group of non-null `keys`, sorted ascending by `order_by`.

    - `totals`: cumulative sum up to and including the current row, treating nulls as 0.
    - `latest`: last non-null value up to and including the current row (forward fill).
    - `previous`: value from the preceding row (lag).

    Groups are split into blocks. Windows run within the blocks in parallel, and the state carried
    over from earlier blocks is computed from one summary row per block. `block` must be
    non-decreasing along `order_by`, such as a timestamp truncated to the hour. It may be null only
    for an entire group, which is then not split and needs no summary. If omitted, blocks come from
    range partitioning, which costs an extra shuffle but works for any ordering.

    If `block` is given, `df` is read twice; materialize it first if it is expensive to compute.
    `tasks` sets the number of partitions to distribute the blocks across; by default Spark decides.
    """
    totals = totals or {}
    latest = latest or {}
    previous = previous or {}
    if block is None:
        range_partitioned = df.repartitionByRange(*keys, *order_by)
        blocks = materialize(
            range_partitioned.withColumn("_block", F.spark_partition_id())
        )
    else:
        blocks = df.withColumn("_block", block)

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    is_block_start = F.row_number().over(block_window) == 1
    initial_state = F.col("_inherited")
    new_columns = {}
    for name, value in totals.items():
        new_columns[name] = F.zeroifnull(
            F.sum(value).over(running_window)
        ) + F.zeroifnull(initial_state[name])
    for name, value in latest.items():
        new_columns[name] = F.coalesce(
            F.last(value, ignorenulls=True).over(running_window), initial_state[name]
        )
    for name, value in previous.items():
        new_columns[name] = F.when(is_block_start, initial_state[name]).otherwise(
            F.lag(value).over(block_window)
        )

    block_states = _block_initial_state(
        drop_null_rows(blocks, "_block"), keys, order_by, totals, latest, previous
    )
    if tasks:
        blocks = blocks.repartition(tasks, *keys, "_block")
    joined = blocks.join(block_states, [*keys, "_block"], "left")
    return joined.select(
        *df.columns, *[value.alias(name) for name, value in new_columns.items()]
    )


def _block_initial_state(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    latest: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the state of the running columns just before each block's first row."""
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    summaries = blocks.groupBy(*keys, "_block").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in latest.items()
        ],
        *[F.max_by(value, sort_key).alias(name) for name, value in previous.items()],
    )
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    state = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in totals],
        *[
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in latest
        ],
        *[F.lag(name).over(group_window).alias(name) for name in previous],
    )
    return summaries.select(*keys, "_block", state.alias("_inherited"))


def aggregate_trailing_days(
    daily: DataFrame, keys: Sequence[str], window_days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate over the trailing `window_days` calendar days for each key and date in `daily`.

    Each row is exploded into the dates it contributes to, with `age` holding the offset in days.
    """
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(*keys, F.date_add("dt", F.col("age")).alias("dt"))
        .agg(F.min("age").alias("_youngest"), *aggregates)
        .filter(F.col("_youngest") == 0)
        .drop("_youngest")
    )
