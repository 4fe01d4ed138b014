"""Language identification using prediction by partial matching (PPM): pick the model that compresses the text best.

Implements method C with exclusions, following Moffat, "Implementing the PPM Data Compression Scheme" (1990). Counts
are frozen after training, so a text's code length depends only on that text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import Fields, flatten_bytes, map_blocks
from tickloom.llm.columns import sanitize_text
from tickloom.llm.ngrams import (
    MAX_ORDER,
    NgramCounts,
    bounded_sample,
    count_ngrams,
    letters_only,
    to_lower_order,
    sum_ngram_scores,
)

UNDETERMINED = "und"


class ContextTree:
    """One language's next-byte counts for all contexts of up to ``order`` bytes, stored from highest order down."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels = [level := NgramCounts(ngrams, counts)]
        # PPM exclusions: per context, the parent's total count of the bytes it predicts, excluded after an escape.
        self._ruled_out = []
        for _ in range(order):
            parent = NgramCounts(to_lower_order(level.grams), level.counts[:-1])
            self._ruled_out.append(
                level.sum_by_context(parent.count_of(to_lower_order(level.grams)))
            )
            self._levels.append(level := parent)
        # In the order -1 fallback, each of the 256 byte values has a count of 1.
        self._ruled_out.append(level.varieties)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's predicted byte, including escapes from known contexts lacking it."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for level, exclusions in zip(self._levels, self._ruled_out):
            node = level.node_of(ngrams)
            count = level.count_of(ngrams)
            escape_count = level.varieties[node]
            is_known, escapes = escape_count > 0, count == 0
            total_count = level.totals[node] - excluded + escape_count
            bits[pending[is_known]] += np.log2(
                total_count[is_known] / np.where(escapes, escape_count, count)[is_known]
            )
            pending = pending[escapes]
            ngrams = to_lower_order(ngrams[escapes])
            excluded = exclusions[node[escapes]]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """PPM classifier with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def predict(self, texts: pa.Array) -> Fields:
        if not self.trees:
            n_rows = len(texts)
            return {
                "lang_pred": [UNDETERMINED] * n_rows,
                "score": [0.0] * n_rows,
                "bits_per_byte": [None] * n_rows,
            }
        letters = letters_only(texts)
        bits = sum_ngram_scores(letters, self.order, self._code_lengths)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(list(self.trees), object)[bits.argmin(axis=1)],
                UNDETERMINED,
            ),
            "score": has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(1, np.diff(flatten_bytes(letters)[1])),
                mask=~has_letter,
            ),
        }

    def _code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [tree.code_lengths(ngrams) for tree in self.trees.values()]
        )


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    doc_id: str = "doc_id",
    *,
    order: int = 4,
    max_training_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a language identification model on the rows where ``lang`` is not null.

    Args:
        doc_id: Document id column, used only for sampling.
        order: Maximum context length in bytes.
        max_training_bytes: Byte budget for the sample of whole texts, split equally across languages. This also bounds
            the model size. A language is skipped if none of the texts that fit its budget contains a letter.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}.")
    train_df = labelled_df.select(
        F.col(doc_id).alias("id"),
        F.col(lang).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
    )
    stats = count_ngrams(
        bounded_sample(train_df, max_training_bytes), order, letters_only
    )
    return LanguageModel(
        order,
        {
            name: ContextTree(ngrams, counts, order)
            for name, (ngrams, counts) in stats.items()
        },
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict each document's language, adding or replacing ``lang_pred``, ``score`` and ``bits_per_byte``.

    Each text is reduced to lowercase runs of letters and scored without truncation. ``lang_pred`` is the language with
    the shortest code length, with ties broken alphabetically, and ``score`` is its posterior probability under a
    uniform prior. A high ``bits_per_byte`` indicates a language not seen in training. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model is empty. Duplicate rows get the same prediction.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return map_blocks(
        docs, sanitize_text(text), lambda texts: model_bc.value.predict(texts), schema
    )
