"""Order-dependent operators for skewed keys that are too large for one task.

A window partitioned by symbol or topic alone would send a hot key's entire history to a single task. These
operators split each key's rows into *blocks*, such as hours or offset ranges, process the blocks in parallel,
and combine them using one summary row per block. The results match those of a plain window.

``block`` must be an expression that is non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.arrays import count_below
from tickloom.functions.times import period_number, period_start, shift_timestamp
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import materialize

CHUNK_ROWS = 50_000
BLOCK_TIMES = 20_000

AggregateFunction = Callable[[str], Column]


def assign_blocks(
    rows: DataFrame, keys: Sequence[str], time: str, length: timedelta
) -> DataFrame:
    """Add ``block``: the start of an interval of at most ``length`` with few timestamps per key, even during bursts.

    Each period is split about every ``BLOCK_TIMES`` distinct timestamps, estimated from a deterministic hash-based
    sample. ``rows`` is read twice.
    """
    samples_per_block = min(16, BLOCK_TIMES)
    periods = rows.withColumn("block", period_start(time, length))
    samples = periods.filter(
        F.pmod(F.xxhash64(time), F.lit(BLOCK_TIMES // samples_per_block)) == 0
    )
    split_times = F.filter(
        F.sort_array(F.collect_set(time)), lambda _, i: (i + 1) % samples_per_block == 0
    )
    splits = (
        samples.groupBy(*keys, "block")
        .agg(split_times.alias("_cuts"))
        .filter("size(_cuts) > 0")
    )
    previous_split = F.when(
        F.isnotnull("_cuts"),
        F.get("_cuts", count_below(F.col("_cuts"), F.col(time)) - 1),
    )
    joined = lookup_join(periods, splits, [*keys, "block"], "left", fine_keys=True)
    return joined.select(
        *rows.columns, F.coalesce(previous_split, "block").alias("block")
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column
) -> DataFrame:
    """Add a ``previous`` struct with the key's preceding row by the unique column ``order``, or null if none."""
    return _with_neighbour(rows, keys, order, block, "previous", F.lag, F.min, F.max)


def with_next(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column
) -> DataFrame:
    """Add a ``following`` struct with the key's next row by the unique column ``order``, or null if none."""
    return _with_neighbour(rows, keys, order, block, "following", F.lead, F.max, F.min)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    output_col: str,
    offset_fn: AggregateFunction,
    boundary_agg: AggregateFunction,
    neighbour_agg: AggregateFunction,
) -> DataFrame:
    """Add the adjacent row as ``output_col``, using ``offset_fn`` (lag or lead) within each block.

    The boundary row selected by ``boundary_agg`` gets the row that ``neighbour_agg`` selects from the adjacent block.
    """
    row = _row_struct(rows, keys, order)
    blocks = rows.withColumn("_block", block).repartition(*keys, "_block")
    within_block = blocks.withColumn(
        output_col,
        offset_fn(row).over(Window.partitionBy(*keys, "_block").orderBy(order)),
    )
    boundaries = blocks.groupBy(*keys, "_block").agg(
        boundary_agg(row).alias("_near"), neighbour_agg(row).alias("_far")
    )
    cross_block = boundaries.select(
        *keys,
        "_near.*",
        offset_fn("_far")
        .over(Window.partitionBy(*keys).orderBy("_block"))
        .alias(output_col),
    )
    return (
        within_block.filter(F.col(output_col).isNotNull())
        .drop("_block")
        .unionByName(cross_block)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **totals: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Add running totals up to and including each row, given as ``name=(F.sum | F.min | F.max, column)``.

    Each block is seeded with one extra row holding the totals of all preceding blocks. ``rows`` is read twice.
    """
    data_rows = rows.withColumns(
        {
            "_block": block,
            "_own": F.lit(True),
            **{name: column for name, (_, column) in totals.items()},
        }
    )
    aggregates = {name: agg_fn(name) for name, (agg_fn, _) in totals.items()}

    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = data_rows.groupBy(*keys, "_block").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    seed_rows = block_totals.withColumns(
        {name: agg.over(preceding_blocks_window) for name, agg in aggregates.items()}
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded = data_rows.unionByName(seed_rows, allowMissingColumns=True)
    running_totals = seeded.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )
    return running_totals.filter("_own").drop("_block", "_own")


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    values: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` consecutive rows with equal ``values`` (null-safe).

    ``run`` is the 1-based index among all of a key's runs, and ``length`` is the row count. The ``first``, ``last``
    and ``following`` structs hold the run's first row, its last row and the row after it, if any.
    """
    # Only a block's first and last segments can be part of a longer run, so only they go through the per-key window.
    is_boundary = F.expr("piece = 1 or following is null")
    segments = materialize(
        _pieces(rows, keys, order, block, values).filter(
            is_boundary | (F.col("length") >= min_length)
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("_block", "piece")
    state = F.struct(*(f"first.{name}" for name in values))
    run_increment = F.when(F.col("piece") > 1, F.col("piece") - 1).when(
        state.eqNullSafe(F.lag(state).over(key_window)), 0
    )
    boundary_segments = segments.filter(is_boundary).withColumns(
        {
            "run": F.sum(run_increment.otherwise(1)).over(key_window),
            "following": F.coalesce("following", F.lead("first").over(key_window)),
        }
    )
    merged_runs = boundary_segments.groupBy(*keys, "run").agg(
        F.sum("length").alias("length"),
        F.min_by("first", "_block").alias("first"),
        F.max_by("last", "_block").alias("last"),
        F.max_by("following", "_block").alias("following"),
    )

    run_offsets = boundary_segments.filter("piece > 2").selectExpr(
        *keys, "_block", "run - piece as runs_before"
    )
    interior_runs = (
        segments.filter(~is_boundary)
        .join(run_offsets, [*keys, "_block"])
        .withColumn("run", F.expr("runs_before + piece"))
    )
    return merged_runs.filter(F.col("length") >= min_length).union(
        interior_runs.select(*merged_runs.columns)
    )


def _pieces(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    values: Sequence[str],
) -> DataFrame:
    """Return the run segments within each block, with a 1-based index in ``piece``."""
    row = _row_struct(rows, keys, order)
    state = F.struct(*values)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    flagged = rows.withColumn("_block", block).withColumns(
        {
            "_place": F.row_number().over(block_window),
            "_starts": ~state.eqNullSafe(F.lag(state).over(block_window)),
            "_ends": ~state.eqNullSafe(F.lead(state).over(block_window)),
            "following": F.lead(row).over(block_window),
        }
    )
    is_start = F.col("_starts")
    boundaries = flagged.filter("_starts or _ends").select(
        *keys,
        "_block",
        "_ends",
        F.count_if(is_start)
        .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("piece"),
        F.when(is_start, 1)
        .otherwise(F.col("_place") - F.lag("_place").over(block_window) + 1)
        .alias("length"),
        F.when(is_start, row).otherwise(F.lag(row).over(block_window)).alias("first"),
        row.alias("last"),
        "following",
    )
    return boundaries.filter("_ends").drop("_ends")


def assign_overlapping_periods(
    rows: DataFrame, time: str, length: timedelta, reach: timedelta
) -> DataFrame:
    """Assign rows to periods that each overlap the previous period by ``reach``.

    Adds ``period`` and ``own``, which is false for rows replicated into the overlap. A window partitioned by key and
    period can then look back by ``reach``, or ahead if it is negative. Filter on ``own`` afterwards.
    """
    base_period = period_number(time, length)
    periods = F.sequence(
        base_period, period_number(shift_timestamp(time, reach), length)
    )
    return rows.withColumn("period", F.explode(periods)).withColumn(
        "own", F.col("period") == base_period
    )


def assign_overlapping_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    lookback: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Group each key's blocks into chunks of about ``chunk_rows`` that also include the preceding ``lookback`` rows.

    Adds ``chunk``, ``own`` (false for rows replicated into the overlap) and ``last_chunk`` (true in a key's final
    chunk). A small key gets one chunk with no replication, and a hot key is split as needed. ``rows`` is read twice.
    """
    blocks = rows.withColumn("_block", block)
    key_window = Window.partitionBy(*keys).orderBy("_block")
    # Cap the size at one chunk so that an oversized block is replicated to the next chunk rather than to many.
    block_sizes = blocks.groupBy(*keys, "_block").agg(
        F.least(F.count("*"), F.lit(chunk_rows)).alias("size")
    )
    chunk_assignments = (
        block_sizes.withColumn("end", F.sum("size").over(key_window))
        .withColumn("home", F.expr(f"(end - size) div {chunk_rows}"))
        .withColumn("final", F.max("home").over(Window.partitionBy(*keys)))
        .filter("final > 0")
        .withColumn(
            "chunk",
            F.expr(
                f"explode(sequence(home, least((end - 1 + {lookback}) div {chunk_rows}, final)))"
            ),
        )
        .selectExpr(
            *keys,
            "_block",
            "chunk",
            "chunk = home as own",
            "chunk = final as last_chunk",
        )
    )
    # The assignments cover only hot keys, so they are usually small enough to broadcast, avoiding a shuffle of the rows.
    chunked = lookup_join(
        blocks, chunk_assignments, [*keys, "_block"], "left", fine_keys=True
    )
    return chunked.fillna({"chunk": 0, "own": True, "last_chunk": True}).drop("_block")


def _row_struct(rows: DataFrame, keys: Sequence[str], order: str) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order``."""
    return F.struct(
        order, *(name for name in rows.columns if name not in (*keys, order))
    )
