"""Temperature-based source mixing: flatten the token distribution only as needed, then sample each source's quota.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional). Its documents are
hashed into blocks, and each epoch visits the blocks in a new permutation. The last epoch stops when the quota is
reached. Finding that cutoff shuffles only ids and counts, never the document text.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    WORD_PATTERN,
    spare_name,
    sanitize_text,
    with_struct_fields,
)
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import materialize, materialize_with_count

# The low bits of a document's hash select its block; the high bits order it within the block.
_BLOCK_BITS, _ORDER_BITS = 22, 40
_BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    *,
    tokens: str | None = None,
    budget: int | None = None,
    min_entropy: float = 0.98,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a mix of sources, returning one row for each time a document is sampled.

    Adds or replaces these columns:

    - ``n_tokens``: the ``tokens`` column if given (null or negative values count as 0), otherwise the full word count.
    - ``source_weight``: the source's share of the budget. It is met to within one document, and never exceeded.
    - ``epoch``: the zero-based pass over the source that produced the row.
    - ``position``: a sort key from 0 up to 1 that interleaves the sources evenly.

    Null is treated as a regular source. Null and empty texts use no budget and are sampled with their block; a source
    with no tokens produces no rows. Rows with the same id and text share a position and are kept or dropped together.

    Args:
        budget: Total tokens in the mix. Defaults to the total in ``docs``.
        min_entropy, max_epochs: See :func:`mixing_exponent`.
    """
    key_col, hash_col, size_col, plan_col, epoch_col = map(
        spare_name, ("key", "draw", "size", "plan", "epoch")
    )
    count = (
        F.greatest(F.col(tokens), F.lit(0))
        if tokens
        else F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN))
    )
    hashed = docs.select(
        "*",
        F.to_json(F.array(source)).alias(key_col),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), doc_id, text), 64 - _BLOCK_BITS - _ORDER_BITS
        ).alias(hash_col),
        count.cast("long").alias(size_col),
    )
    token_counts = materialize(
        hashed.groupBy(key_col, hash_col).sum(size_col).toDF("key", "draw", "tokens")
    )
    plans, n_sources = _plan_sources(
        token_counts, budget, min_entropy, max_epochs, seed
    )

    lookup = plans.select(F.col("key").alias(key_col), F.struct("*").alias(plan_col))
    joined = lookup_join(
        hashed, lookup, [key_col], lookup_rows=n_sources, salt_by=[hash_col]
    )
    plan = F.col(plan_col)
    exploded = joined.select(
        "*", F.explode(F.sequence(F.lit(0), plan["whole_epochs"])).alias(epoch_col)
    )
    slot = _place(F.col(hash_col), plan["key"], plan["blocks"], F.col(epoch_col), seed)
    n_slots = plan["blocks"] * 2.0**_ORDER_BITS
    result = F.struct(
        F.col(size_col).alias("n_tokens"),
        plan["weight"].alias("source_weight"),
        F.col(epoch_col).alias("epoch"),
        (
            (F.col(epoch_col) + slot / n_slots)
            / (plan["whole_epochs"] + plan["stop"] / n_slots)
        ).alias("position"),
    )
    sampled = exploded.filter(
        (F.col(epoch_col) < plan["whole_epochs"]) | (slot < plan["stop"])
    )
    return with_struct_fields(sampled, result).drop(
        key_col, hash_col, size_col, plan_col, epoch_col
    )


def mixing_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    min_entropy: float,
    max_epochs: float,
) -> float:
    """Compute the mixing exponent, given ``counts[i]`` sources with ``sizes[i]`` tokens each.

    Returns the largest exponent at which the weights' entropy, normalized by that of uniform weights, is at least
    ``min_entropy``. If any source would then exceed ``max_epochs``, returns the smallest exponent at which none does.
    """
    if budget < 0 or budget > max_epochs * (sizes @ counts):
        raise ValueError(
            f"A budget of {budget} tokens cannot be met in {max_epochs} epochs."
        )

    def meets_entropy(exponent: float) -> bool:
        weights = sizes**exponent / (sizes**exponent @ counts)
        return -(weights * np.log(weights)) @ counts >= min_entropy * math.log(
            counts.sum()
        )

    def fits_max_epochs(exponent: float) -> bool:
        return budget * sizes.min() ** (exponent - 1) <= max_epochs * (
            sizes**exponent @ counts
        )

    return max(
        _bisect(meets_entropy, holds_at=0.0, towards=1.0),
        _bisect(fits_max_epochs, holds_at=1.0, towards=0.0),
    )


def _bisect(
    predicate: Callable[[float], bool], holds_at: float, towards: float
) -> float:
    """Find the point closest to ``towards`` that satisfies a monotonic predicate."""
    if predicate(towards):
        return towards
    for _ in range(_BISECTION_STEPS):
        midpoint = (holds_at + towards) / 2
        holds_at, towards = (
            (midpoint, towards) if predicate(midpoint) else (holds_at, midpoint)
        )
    return holds_at


def _plan_sources(
    token_counts: DataFrame,
    budget: int | None,
    min_entropy: float,
    max_epochs: float,
    seed: int,
) -> tuple[DataFrame, int]:
    """Return a sampling plan for each source, and the number of sources.

    A plan has the source's ``weight``, ``blocks``, ``whole_epochs`` and ``stop``, the cutoff in the last partial epoch.
    """
    totals = token_counts.groupBy("key").agg(
        F.sum("tokens").alias("total"), F.count("*").alias("documents")
    )
    totals, n_sources = materialize_with_count(totals.filter("total > 0"))
    exponent, normalizer = 1.0, 1.0
    if n_sources:
        # Safe to collect: any number of sources with T tokens in total have fewer than sqrt(2 T) distinct sizes.
        sizes, counts = (
            column.to_numpy()
            for column in totals.groupBy("total").count().toArrow().sort_by("total")
        )
        budget = int(sizes @ counts) if budget is None else budget
        exponent = mixing_exponent(sizes, counts, budget, min_entropy, max_epochs)
        normalizer = float(sizes**exponent @ counts)

    weighted = totals.withColumn("weight", F.pow("total", exponent) / normalizer)
    quotas = weighted.withColumn(
        "quota", F.round(F.col("weight") * (budget or 0)).cast("long")
    ).selectExpr(
        "key",
        "weight",
        # Use about sqrt(documents) blocks to keep the partitions of both windows below small.
        f"shiftleft(1L, int(least(ceil(log2(documents) / 2), {_BLOCK_BITS}))) as blocks",
        "int(quota div total) as whole_epochs",
        "quota % total as unspent",
    )
    slot = _place(
        F.col("draw"), F.col("key"), F.col("blocks"), F.col("whole_epochs"), seed
    )
    last_epoch = lookup_join(
        token_counts, quotas, ["key"], lookup_rows=n_sources
    ).select(
        "key",
        "tokens",
        "unspent",
        slot.alias("stop"),
        F.shiftright(slot, _ORDER_BITS).alias("turn"),
    )
    cutoff_blocks = _find_budget_cutoff(last_epoch, "turn")
    candidates = lookup_join(
        last_epoch.drop("unspent"),
        cutoff_blocks,
        ["key", "turn"],
        lookup_rows=n_sources,
    )
    cutoffs = _find_budget_cutoff(candidates, "stop").select("key", "stop")
    return (
        materialize(
            quotas.join(cutoffs, "key").withColumn(
                "stop", F.expr("if(unspent = 0, 0, stop)")
            )
        ),
        n_sources,
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each source's first ``order_col`` value at which the running token total exceeds ``unspent``.

    In the result, ``unspent`` is the budget remaining just before that value.
    """
    totals = df.groupBy("key", "unspent", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("unspent", F.col("unspent") - preceding_tokens)
    return remaining.filter("0 <= unspent and unspent < tokens").select(
        "key", order_col, "unspent"
    )


def _place(
    doc_hash: Column, source_key: Column, n_blocks: Column, epoch: Column, seed: int
) -> Column:
    """Compute a document's sort position within an epoch.

    The block count is a power of 2, so an odd factor and a shift give an affine permutation of the blocks.
    """
    factor, shift = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), source_key, epoch), n_blocks)
        for salt in range(2)
    )
    block_rank = (factor.bitwiseOR(1) * (doc_hash % n_blocks) + shift) % n_blocks
    return F.shiftleft(block_rank, _ORDER_BITS) + F.shiftright(doc_hash, _BLOCK_BITS)
