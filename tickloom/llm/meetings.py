"""Tiled pairwise comparison of documents in groups of any size, avoiding a row per pair or a single task per group.

A comparison group (``meeting``) compares either its ``HOST`` side with its ``GUEST`` side, or all pairs of members.
Each side is hash-partitioned into blocks of bounded weight. Each pair of blocks forms a *tile*, which a single task
processes in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import materialize_with_count

HOST, GUEST = 1, 2
BOTH_SIDES = HOST | GUEST

_ROWS_PER_BATCH = 1024


class TileMember(NamedTuple):
    """A document in a tile, with its known connected component and the payload used for comparison."""

    tile: int
    side: int
    id: int
    component: int
    payload: bytes


def assign_to_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Explode each (``meeting``, ``side``, ``id``, ``component``, ``weight``) row into one row per assigned tile."""
    members, row_count = materialize_with_count(members)
    side = F.col("side")

    def count_blocks(side_mask: int) -> Column:
        return F.ceil(
            F.sum(F.when(side.bitwiseAND(side_mask) > 0, F.col("weight")))
            / block_weight
        )

    sizes = members.groupBy("meeting").agg(
        count_blocks(HOST).alias("hosts"), count_blocks(GUEST).alias("guests")
    )
    own_blocks = F.expr(f"if(side = {HOST}, hosts, guests)")
    other_blocks = F.expr(f"if(side = {HOST}, guests, hosts)")
    assignments = lookup_join(
        members, sizes, ["meeting"], lookup_rows=row_count, fine_keys=True
    ).select(
        "*",
        F.pmod(F.xxhash64("id"), own_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias("other"),
    )
    own, other = F.col("own"), F.col("other")
    side = (
        F.when((side != BOTH_SIDES) | (own == other), side)
        .when(own < other, HOST)
        .otherwise(GUEST)
    )
    tile = F.when(side == HOST, F.xxhash64("meeting", own, other)).otherwise(
        F.xxhash64("meeting", other, own)
    )
    return assignments.select(tile.alias("tile"), side.alias("side"), "id", "component")


def map_tiles(
    members: DataFrame,
    tile_fn: Callable[[list[TileMember]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile and return its rows. ``members`` must have the columns of :class:`TileMember`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[TileMember]:
        for batch in batches:
            for i in range(0, len(batch), _ROWS_PER_BATCH):
                yield from map(
                    TileMember,
                    *(
                        c.to_numpy(False).tolist()
                        for c in batch.slice(i, _ROWS_PER_BATCH).columns
                    ),
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            row
            for _, tile in groupby(iter_rows(batches), itemgetter(0))
            for row in tile_fn(list(tile))
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return (
        members.select(*TileMember._fields)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(run, schema)
    )
