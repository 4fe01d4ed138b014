"""Quality rules that reject repetitive texts, using a word-level suffix array to measure repetition."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import (
    Fields,
    binary_array,
    byte_lookup_table,
    flatten_bytes,
    map_blocks,
    range_sums,
)
from tickloom.llm.columns import sanitize_text, with_struct_fields

_IS_SPACE = byte_lookup_table(b" \t\n\v\f\r")
_IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")

# Number of word comparisons per step when computing common prefix lengths.
_COMPARISONS_PER_BATCH = 1 << 20

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_chars long,
    longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


def measure_repetition(
    docs: DataFrame, text: str = "text", min_repeat_words: int = 5
) -> DataFrame:
    """Find passages of at least ``min_repeat_words`` words that occur more than once within a text.

    Words are split on ASCII whitespace and compared exactly. Occurrences may overlap, and the first one counts too.
    All metrics are 0 for a null or empty text. Rows are processed independently, so duplicate rows get the same
    metrics. Memory use is proportional to the longest text. Adds or replaces these columns:

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``, ``repeat_chars``: the number of words covered by repeats and their length in code points.
    - ``longest_repeat``: the length of the longest repeat in words.
    - ``repeat_spans``: the union of the repeats, as code point offsets with exclusive ends.
    """
    if min_repeat_words < 1:
        raise ValueError("min_repeat_words must be at least 1.")
    return map_blocks(
        docs,
        sanitize_text(text),
        partial(_measure_block, min_repeat_words=min_repeat_words),
        _METRICS_SCHEMA,
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    *,
    min_words: int = 10,
    min_repeat_words: int = 5,
    max_word_percent: int = 20,
    max_covered_fraction: float = 0.3,
    max_longest_repeat: int = 100,
) -> DataFrame:
    """Add the :func:`measure_repetition` columns and the rule results. A text exactly at a threshold passes.

    - ``covered_fraction``: the fraction of word characters covered by repeats; 0 if there are no words.
    - ``base_failed``: the text has fewer than ``min_words`` words (null and empty texts have none), or repeats cover
      more than ``max_word_percent`` of its words.
    - ``kept``: not ``base_failed``, and within ``max_covered_fraction`` and ``max_longest_repeat`` words.
    """
    n_words = F.col("n_words")
    coverage = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_word_percent * n_words
    )
    kept = (
        ~failed
        & (coverage <= max_covered_fraction)
        & (F.col("longest_repeat") <= max_longest_repeat)
    )
    rule_results = F.struct(
        coverage.alias("covered_fraction"),
        failed.alias("base_failed"),
        kept.alias("kept"),
    )
    return with_struct_fields(
        measure_repetition(docs, text, min_repeat_words), rule_results
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    suffix_order = np.argsort(symbols)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = symbols[suffix_order]
    prefix_length = 1
    while len(tied):
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffix_order[tied]] = 1 + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.r_[is_group_start[1:], True])]
        suffixes = suffix_order[tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        key_order = np.argsort(keys)
        suffix_order[tied], keys = suffixes[key_order], keys[key_order]
        prefix_length *= 2
    return suffix_order


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``suffix_order`` and its predecessor.

    ``symbols`` must be non-negative. Only adjacent suffixes with different preceding symbols are compared. Every other
    value is the LCP of the suffix one position earlier in the text, minus one (Kärkkäinen, Manzini and Puglisi,
    "Permuted Longest-Common-Prefix Array").
    """
    size = len(symbols)
    padded = np.r_[symbols, -1]
    irreducible = padded[suffix_order[1:] - 1] != padded[suffix_order[:-1] - 1]
    curr = suffix_order[1:][irreducible]
    prev = suffix_order[:-1][irreducible]
    match_end = np.arange(size)
    matched = 0
    while len(curr):
        offsets = matched + np.arange(
            max(1, min(matched, _COMPARISONS_PER_BATCH // len(curr)))
        )
        mismatch = (
            padded[np.minimum(curr[:, None] + offsets, size)]
            != padded[np.minimum(prev[:, None] + offsets, size)]
        )
        finished = mismatch.any(axis=1)
        match_end[curr[finished]] += offsets[mismatch[finished].argmax(axis=1)]
        curr = curr[~finished]
        prev = prev[~finished]
        matched = matched + len(offsets)
    return np.maximum.accumulate(match_end)[suffix_order] - suffix_order


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeat occurrences that are not contained in a longer one."""
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    # The depth of the innermost LCP interval around a suffix is the length of the longest repeat starting there.
    depth = np.empty_like(suffix_order)
    depth[suffix_order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth >= min_length) & (np.diff(depth, prepend=0) >= 0))
    return starts, starts + depth[starts]


def _measure_block(texts: pa.Array, min_repeat_words: int) -> Fields:
    data, offsets = flatten_bytes(texts)
    word_starts, word_ends, word_ids = _words(data, offsets)
    word_offsets = np.searchsorted(word_starts, offsets)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

    # Give each text a disjoint symbol range, so one suffix array covers the block and no repeat crosses texts.
    starts, ends = maximal_repeats(
        text_ids * len(text_ids) + word_ids, min_repeat_words
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_ids[starts], ends - starts)
    is_span_start = starts >= np.r_[0, ends][:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    span_offsets = np.searchsorted(starts, word_offsets)

    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    word_starts, word_ends, text_starts = (
        positions - np.searchsorted(continuation_bytes, positions)
        for positions in (word_starts, word_ends, offsets)
    )
    cumulative_chars = np.r_[0, np.cumsum(word_ends - word_starts)]
    origin = text_starts[text_ids[starts]]
    spans = pa.StructArray.from_arrays(
        [word_starts[starts] - origin, word_ends[ends - 1] - origin], ["start", "end"]
    )
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(cumulative_chars[word_offsets]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": range_sums(ends - starts, span_offsets),
        "repeat_chars": range_sums(
            cumulative_chars[ends] - cumulative_chars[starts], span_offsets
        ),
        "longest_repeat": longest,
        "repeat_spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }


def _words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize on whitespace and return each word's start and end byte offsets and its dictionary-encoded id."""
    in_word = ~_IS_SPACE[data]
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    words = binary_array(data[in_word], np.r_[0, np.cumsum(ends - starts)])
    return starts, ends, words.dictionary_encode().indices.to_numpy()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
