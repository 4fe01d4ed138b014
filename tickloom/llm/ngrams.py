"""Byte n-gram utilities for the classifiers: sampling labelled texts, counting on Spark and looking up counts.

Each n-gram is packed into one integer. The lowest byte is the predicted byte and the higher bytes are its context, with
the most recent byte most significant, so sorting n-grams gives a depth-first traversal of the context tree.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import (
    BLOCK_BYTES,
    binary_array,
    byte_lookup_table,
    flatten_bytes,
    range_sums,
    split_blocks,
)

MAX_ORDER = 6
MAX_LABELS = 500

SPACE = 0x20

# This byte never occurs in UTF-8, so it can pad the context before the start of a sequence.
_START_PADDING_BYTE = 0xFF
_IS_LETTER = byte_lookup_table(
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
)

# Rows are hashed into buckets of geometrically decreasing size, so some buckets fit the budget at any table size.
_BUCKETS_PER_HALVING = 16
_MAX_BUCKETS = 64 * _BUCKETS_PER_HALVING
_MIN_ROW_BYTES = 256


def bounded_sample(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole (``id``, ``label``, ``text``) rows by hash, up to ``max_bytes`` of text in total.

    The budget is split equally across labels, and a label that fits its share is included in full. Each row counts as
    at least 256 bytes, which also bounds the row count. Rows with a null label are dropped. The added ``weight`` column
    is the number of rows of the same label that each sampled row represents.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("id", "text"), 11) + 1) / 2.0**53
    bucketed = labelled.filter("label is not null").withColumn(
        "lot", F.floor(-_BUCKETS_PER_HALVING * F.log2(uniform))
    )
    bucket_sizes = bucketed.groupBy("label", "lot").agg(
        F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_BYTES)))
    )
    collected = bucket_sizes.limit(MAX_LABELS * _MAX_BUCKETS + 1).toArrow()
    label_count = len(collected["label"].unique())
    if label_count > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")

    sorted_buckets = collected.sort_by([("lot", "descending")])
    total_bytes = Counter()
    sampled_bytes = Counter()
    fits_budget = []
    for label, _, size in zip(*sorted_buckets.to_pydict().values()):
        fits_budget.append(sampled_bytes[label] + size <= max_bytes // label_count)
        total_bytes[label] += size
        sampled_bytes[label] += size * fits_budget[-1]
    selected = sorted_buckets.filter(pa.array(fits_budget, pa.bool_())).select(
        ["label", "lot"]
    )
    weights = pa.array(
        [
            total_bytes[label] / sampled_bytes[label]
            for label in selected["label"].to_pylist()
        ],
        pa.float64(),
    )
    selected = labelled.sparkSession.createDataFrame(
        selected.append_column("weight", weights)
    )
    return bucketed.join(F.broadcast(selected), ["label", "lot"]).drop("lot")


def count_ngrams(
    sample: DataFrame, order: int, preprocess: Callable[[pa.Array], pa.Array]
) -> dict[str | int, tuple[np.ndarray, np.ndarray]]:
    """Return each label's n-grams and counts after applying ``preprocess``, with at most one n-gram per sample byte."""

    def count_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for block in split_blocks(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    for grams, _ in _iter_ngram_slices(preprocess(block), order):
                        grams, counts = np.unique(grams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "label": pa.repeat(label, len(grams)),
                                "gram": grams,
                                "n": counts,
                            }
                        )

    schema = f"label {dict(sample.dtypes)['label']}, gram long, n long"
    partial_counts = sample.select("label", "text").mapInArrow(count_by_block, schema)
    totals = (
        partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    by_label = {
        label.as_py(): totals.filter(pc.equal(totals["label"], label))
        for label in totals["label"].unique()
    }
    return {
        label: (table["gram"].to_numpy(), table["n"].to_numpy())
        for label, table in sorted(by_label.items())
    }


def letters_only(texts: pa.Array) -> pa.Array:
    """Normalize each text to its lowercased runs of letters, each followed by a single space."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(lowered, *pa.array(["", " "], lowered.type))
    )
    is_letter = _IS_LETTER[data]
    keep_mask = is_letter | np.roll(is_letter, 1)
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return binary_array(
        np.where(is_letter, data, np.uint8(SPACE))[keep_mask], offsets - dropped_before
    )


def sum_ngram_scores(
    sequences: pa.Array, order: int, score_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the n-gram scores over the bytes of each sequence. ``score_fn`` receives sorted, distinct n-grams."""
    sums = 0.0
    for grams, offsets in _iter_ngram_slices(sequences, order):
        encoded = pa.array(grams).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        sums = sums + range_sums(
            score_fn(distinct)[inverse].take(encoded.indices.to_numpy(), axis=0),
            offsets,
        )
    return sums


def to_lower_order(grams: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each n-gram."""
    return grams >> 16 << 8 | grams & 0xFF


class NgramCounts:
    """N-gram counts for a single order, with the total count and number of distinct next bytes for each context.

    Every statistics array ends with a sentinel 0, which lookups of unseen n-grams or contexts resolve to.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.grams, inverse = np.unique(grams, return_inverse=True)
        self.counts = np.bincount(inverse, counts, len(self.grams) + 1)
        self.contexts = np.unique(self.grams >> 8)
        self.totals = self.sum_by_context(self.counts[:-1])
        self.varieties = self.sum_by_context(np.ones(len(self.grams)))

    def sum_by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.node_of(self.grams), values, len(self.contexts) + 1)

    def count_of(self, grams: np.ndarray) -> np.ndarray:
        return self.counts[_find_positions(self.grams, grams)]

    def node_of(self, grams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram's context."""
        return _find_positions(self.contexts, grams >> 8)


def _find_positions(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(queries), np.int64)
    positions = np.searchsorted(sorted_keys, queries)
    return np.where(
        sorted_keys.take(positions, mode="clip") == queries, positions, len(sorted_keys)
    )


def _iter_ngram_slices(
    sequences: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram at every byte in slices of bounded size, along with the sequence offsets within each slice."""
    data, offsets = flatten_bytes(sequences)
    for start in range(0, max(1, len(data)), BLOCK_BYTES):
        context_start = max(0, start - order)
        end = min(len(data), start + BLOCK_BYTES)
        sequence_starts = (
            offsets[(context_start <= offsets) & (offsets < end)] - context_start
        )
        gram_bytes = np.zeros((end - context_start, 8), np.uint8)
        gram_bytes[:, 0] = shifted = data[context_start:end]
        for byte_index in range(order, 0, -1):
            shifted = np.roll(shifted, 1)
            shifted[sequence_starts] = _START_PADDING_BYTE
            gram_bytes[:, byte_index] = shifted
        yield gram_bytes.view("<i8").ravel()[start - context_start :], np.clip(
            offsets, start, end
        ) - start
