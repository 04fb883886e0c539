"""Skew-tolerant row numbers, running totals, lag and top-N over groups of any size.

A Spark window sorts each group in a single task. That is the best plan as long as no group exceeds a
task's even share of the rows, so these operators check for skew first. If there is skew, they sort
globally, which splits a large group across range partitions. They then compute results within each
partition and carry one value per partition across the boundaries.

Every ordering must be unique within a group, so that a retried task sorts the rows deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pagetide.functions.numbers import or_zero
from pagetide.operators.evaluation import computed_once
from pagetide.sources.storage import materialize

# Groups up to this many rows are not worth splitting across partitions. Set to 0 to always use the skew-tolerant plan.
SMALL_GROUP_SETTING = "spark.pagetide.smallGroupRows"
SMALL_GROUP_ROWS = 100_000
SAMPLED_ROWS_PER_SMALL_GROUP = 200

# Groups above this many rows are split regardless of the current core count, since executors may be added.
LARGE_GROUP_ROWS = 5_000_000

# ``monotonically_increasing_id`` stores the row index in this many low bits, below the partition id.
ROW_INDEX_BITS = 33

_POSITION = "_position"
_SLICE = "_slice"
_PIECE = "_piece"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Desc:
    """Marks a sort key as descending with nulls last. Unmarked keys sort ascending with nulls first."""

    key: Column | str


Order = Sequence[Column | str | Desc]


def with_row_numbers(
    rows: DataFrame, group_cols: Sequence[str], **orders: Order
) -> DataFrame:
    """Add one bigint column per keyword with the 1-based row number within each group, in that sort order."""
    if _groups_fit_in_tasks(rows, group_cols):
        windows = {name: _window(group_cols, order) for name, order in orders.items()}
        return rows.withColumns(
            {
                name: F.row_number().over(window).cast("long")
                for name, window in windows.items()
            }
        )

    numbered = positioned = _with_positions(rows, group_cols, orders)
    for name in orders:
        segments = _with_partition_id(positioned, name).groupBy(*group_cols, _SLICE)
        segment_stats = segments.agg(
            F.min(name).alias("_first"), F.count("*").alias("_rows")
        )
        offset = (
            or_zero(F.sum("_rows").over(_preceding_partitions_window(group_cols)))
            - F.col("_first")
            + 1
        )
        # One offset per group and partition. Materialize them so that Spark broadcasts them only if they are small.
        offsets = materialize(
            segment_stats.select(_piece(group_cols), offset.alias(_CARRIED))
        )
        numbered = _apply_carryover(
            _with_partition_id(numbered, name),
            group_cols,
            offsets,
            {name: F.col(name) + F.col(_CARRIED)},
        )
    return numbered


def with_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order: Order, **value_cols: Column
) -> DataFrame:
    """Add one column per keyword with the inclusive running total within each group. Nulls count as 0."""
    sums = {name: F.sum(or_zero(value)) for name, value in value_cols.items()}
    if _groups_fit_in_tasks(rows, group_cols):
        return rows.withColumns(
            {
                name: total.over(_window(group_cols, order))
                for name, total in sums.items()
            }
        )

    partitioned = _with_partition_id(
        _with_positions(rows, group_cols, {_POSITION: order}), _POSITION
    )
    partition_sums = partitioned.groupBy(*group_cols, _SLICE).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    preceding_sums = F.struct(
        *(
            F.sum(name).over(_preceding_partitions_window(group_cols)).alias(name)
            for name in sums
        )
    )
    local_totals = partitioned.withColumns(
        {
            name: total.over(_partition_window(group_cols))
            for name, total in sums.items()
        }
    )
    global_totals = {
        name: F.col(name) + or_zero(F.col(_CARRIED)[name]) for name in sums
    }
    return _apply_carryover(
        local_totals,
        group_cols,
        _compute_carryover(partition_sums, group_cols, preceding_sums),
        global_totals,
    ).drop(_POSITION)


def with_previous_value(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col``, or null for the first row of each group."""
    if _groups_fit_in_tasks(rows, group_cols):
        return rows.withColumn(
            output_col, F.lag(value_col).over(_window(group_cols, order))
        )

    partitioned = _with_partition_id(
        _with_positions(rows, group_cols, {_POSITION: order}), _POSITION
    )
    last_values = partitioned.groupBy(*group_cols, _SLICE).agg(
        F.max_by(value_col, _POSITION).alias(output_col)
    )
    carryover = _compute_carryover(
        last_values,
        group_cols,
        F.last(output_col).over(_preceding_partitions_window(group_cols)),
    )
    # Wrap the value in a struct to distinguish a null previous value from no previous row in the partition.
    lagged = partitioned.withColumn(
        output_col, F.lag(F.struct(value_col)).over(_partition_window(group_cols))
    )
    previous_value = F.when(F.col(output_col).isNull(), F.col(_CARRIED)).otherwise(
        F.col(output_col)[value_col]
    )
    return _apply_carryover(
        lagged, group_cols, carryover, {output_col: previous_value}
    ).drop(_POSITION)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, or overall if ungrouped, with a 1-based int rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole group.
    That optimization covers only small limits; larger ones fall back to numbering all rows.
    """
    if limit >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = with_row_numbers(rows, group_cols, **{rank_col: order})
    else:
        candidates = (
            rows if group_cols else rows.orderBy(*sort_columns(order)).limit(limit)
        )
        numbered = candidates.withColumn(
            rank_col, F.row_number().over(_window(group_cols, order))
        )
    return numbered.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_n_by_any_order(
    rows: DataFrame, group_cols: Sequence[str], limit: int, **orders: Order
) -> DataFrame:
    """Return the rows in their group's top ``limit`` under any of the orderings, with their exact int rank in each.

    Large groups are never sorted globally. Their top-N candidates are selected before the shuffle, then ranked
    by counting the rows that precede each one. Group columns must not be null.
    """
    if _groups_fit_in_tasks(rows, group_cols):
        numbered = rows.withColumns(
            {
                name: F.row_number().over(_window(group_cols, order_by))
                for name, order_by in orders.items()
            }
        )
        return numbered.filter(F.array_min(F.array(*orders)) <= limit)

    rows = materialize(rows)
    top_per_order = (
        top_n_per_group(rows, group_cols, order, limit, _POSITION).drop(_POSITION)
        for order in orders.values()
    )
    candidate_indices = {
        name: F.row_number().over(_window(group_cols, order)) - 1
        for name, order in orders.items()
    }
    ranked = candidates = materialize(
        reduce(DataFrame.union, top_per_order).distinct().withColumns(candidate_indices)
    )
    for name, order in orders.items():
        ranks = _rank_candidates(rows, candidates, group_cols, order, name)
        ranked = (
            ranked.join(ranks, [*group_cols, name])
            .withColumn(name, F.col(_POSITION).cast("int"))
            .drop(_POSITION)
        )
    return ranked.select(*rows.columns, *orders)


def argmax(label_col: str, value_col: str) -> Column:
    """Aggregate to the ``label_col`` of the row with the largest ``value_col``, breaking ties by smallest label."""
    return F.min(F.struct((-F.col(value_col)).alias("shortfall"), label_col))[label_col]


def sort_columns(order: Order) -> list[Column]:
    """Convert an ordering to sort expressions for ``orderBy``."""
    return [
        F.desc_nulls_last(term.key) if isinstance(term, Desc) else F.asc(term)
        for term in order
    ]


def _rank_candidates(
    rows: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    index_col: str,
) -> DataFrame:
    """Map each candidate's 0-based ``index_col`` to its rank among all rows of its group.

    Each row counts the candidates that precede it by binary search. There is one candidate list per group; Spark
    broadcasts the materialized lists only if they are small, and otherwise splits the skewed join partitions.
    """
    keys = [(term.key if isinstance(term, Desc) else term) for term in order]
    keys = [F.col(key) if isinstance(key, str) else key for key in keys]
    entry = F.struct(index_col, *(key.alias(f"key{i}") for i, key in enumerate(keys)))
    candidate_lists = materialize(
        candidates.groupBy(*group_cols).agg(
            F.sort_array(F.collect_list(entry)).alias(_CARRIED)
        )
    )

    precedes = F.lit(False)
    for i in reversed(range(len(keys))):
        candidate_key = F.col(_PIECE)[f"key{i}"]
        row_key = keys[i]
        low, high = (
            (row_key, candidate_key)
            if isinstance(order[i], Desc)
            else (candidate_key, row_key)
        )
        precedes = F.when(low.eqNullSafe(high), precedes).otherwise(
            low.isNull() | (low < high)
        )

    search_state = rows.join(candidate_lists, list(group_cols)).withColumn(
        index_col, F.lit(0)
    )
    num_preceding = F.col(index_col)
    max_candidates = candidate_lists.agg(or_zero(F.max(F.size(_CARRIED)))).first()[0]
    for step in (2**power for power in reversed(range(max_candidates.bit_length()))):
        probed = search_state.withColumn(
            _PIECE, F.get(_CARRIED, num_preceding + step - 1)
        )
        next_index = F.when(
            F.col(_PIECE).isNotNull() & precedes, num_preceding + step
        ).otherwise(num_preceding)
        # Evaluate each step once. Inlining the steps would make the expression grow exponentially.
        search_state = (
            computed_once(probed, **{_POSITION: next_index})
            .drop(index_col)
            .withColumnRenamed(_POSITION, index_col)
        )
    interval_counts = search_state.groupBy(*group_cols, index_col).count()
    return interval_counts.select(
        *group_cols,
        index_col,
        F.sum("count").over(_window(group_cols, [index_col])).alias(_POSITION),
    )


def _window(group_cols: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(*group_cols).orderBy(*sort_columns(order))


def _partition_window(group_cols: Sequence[str]) -> WindowSpec:
    return _window([*group_cols, _SLICE], [_POSITION])


def _preceding_partitions_window(group_cols: Sequence[str]) -> WindowSpec:
    return _window(group_cols, [_SLICE]).rowsBetween(Window.unboundedPreceding, -1)


def _groups_fit_in_tasks(rows: DataFrame, group_cols: Sequence[str]) -> bool:
    """Estimate from a small sample whether every group fits in one task. Affects only the plan, never the result."""
    spark = rows.sparkSession
    small_group_rows = int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))
    if not group_cols or not small_group_rows:
        return False
    fraction = min(1.0, SAMPLED_ROWS_PER_SMALL_GROUP / small_group_rows)
    sizes = (
        rows.select(*group_cols)
        .sample(fraction, seed=0)
        .groupBy(*group_cols)
        .agg((F.count("*") / fraction).alias("rows"))
    )
    max_group_rows, total_rows = sizes.agg(
        or_zero(F.max("rows")), or_zero(F.sum("rows"))
    ).first()
    parallel_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max_group_rows <= max(
        small_group_rows, min(total_rows / parallel_tasks, LARGE_GROUP_ROWS)
    )


def _with_positions(
    rows: DataFrame, group_cols: Sequence[str], orders: dict[str, Order]
) -> DataFrame:
    """Add one id column per ordering that increases by group and sort key, and is consecutive within a partition.

    Spark samples the range partition boundaries, so the result is materialized to keep them stable downstream.
    """
    for name, order in orders.items():
        rows = rows.orderBy(*group_cols, *sort_columns(order)).withColumn(
            name, F.monotonically_increasing_id()
        )
    return materialize(rows)


def _with_partition_id(rows: DataFrame, position_col: str) -> DataFrame:
    return rows.withColumn(_SLICE, F.shiftright(position_col, ROW_INDEX_BITS))


def _piece(group_cols: Sequence[str]) -> Column:
    """Build the join key for a segment: a group's rows within one partition. The struct makes the join null-safe."""
    return F.struct(*group_cols, _SLICE).alias(_PIECE)


def _compute_carryover(
    segments: DataFrame, group_cols: Sequence[str], carryover_expr: Column
) -> DataFrame:
    """Compute the value carried over from earlier partitions for each segment that continues a group.

    Only a partition's first segment can continue a group, so the broadcast has at most one row per shuffle partition.
    """
    is_continuation = F.count("*").over(_preceding_partitions_window(group_cols)) > 0
    flagged = segments.select(
        _piece(group_cols),
        carryover_expr.alias(_CARRIED),
        is_continuation.alias("_continues"),
    )
    return F.broadcast(flagged.filter("_continues").drop("_continues"))


def _apply_carryover(
    rows: DataFrame,
    group_cols: Sequence[str],
    carryover: DataFrame,
    updates: dict[str, Column],
) -> DataFrame:
    """Join each row to its segment's carryover and apply the column ``updates``, which may reference it."""
    joined = rows.select("*", _piece(group_cols)).join(carryover, _PIECE, "left")
    return joined.withColumns(updates).drop(_PIECE, _SLICE, _CARRIED)
