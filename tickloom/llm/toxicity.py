"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

Both are byte-level models of individual words and back off to a shared model of their pooled counts, so an expression
that is too rare to separate the classes is about equally likely under either. Even toxic text is mostly neutral words,
whose small differences would outweigh the few informative ones. The length-normalised log-likelihood ratio is therefore
aggregated into three features, which a logistic regression fitted on held-out folds converts to a probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import (
    Fields,
    binary_array,
    flatten_bytes,
    map_blocks,
    range_sums,
)
from tickloom.llm.columns import sanitize_text
from tickloom.llm.ngrams import (
    MAX_ORDER,
    SPACE,
    NgramCounts,
    bounded_sample,
    count_ngrams,
    letters_only,
    to_lower_order,
    sum_ngram_scores,
)
from tickloom.sources.workspace import materialize

DISCOUNT = 0.75

_NUM_FOLDS = 4
_TOP_TOXIC_WORDS = 3
# Noise threshold: the log-likelihood ratio that a word can reach by chance.
_CHANCE_RATIO = 2.0
_RIDGE = 0.1

_FEATURE_COLUMNS = ("mean_ratio", "worst_ratio", "excess_ratio")
_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in _FEATURE_COLUMNS)

CountArrays = tuple[np.ndarray, np.ndarray]


class SharedBackoff:
    """Interpolated Kneser-Ney model of both classes' pooled counts. Lower orders use continuation counts."""

    def __init__(self, count_arrays: Sequence[CountArrays], order: int) -> None:
        self.order = order
        self.levels = [level := _merge_counts(count_arrays)]
        for _ in range(order):
            self.levels.append(
                level := NgramCounts(
                    to_lower_order(level.grams), np.ones(len(level.grams))
                )
            )

    def probabilities(self, ngrams: np.ndarray, depth: int = 0) -> np.ndarray:
        if depth > self.order:
            return np.full(len(ngrams), 1 / 256)
        return interpolate(
            self.levels[depth],
            ngrams,
            self.probabilities(to_lower_order(ngrams), depth + 1),
        )


class ClassLanguageModels:
    """Non-toxic and toxic language models with a shared backoff model.

    Every n-gram seen in either class gets a pseudocount of one, as does the backoff itself. Pseudocounts are split
    between the classes by size, so an n-gram seen in only one class contributes evidence in proportion to its count.
    """

    def __init__(
        self, non_toxic: Sequence[CountArrays], toxic: Sequence[CountArrays], order: int
    ) -> None:
        self._classes = _merge_counts(non_toxic), _merge_counts(toxic)
        class_sizes = np.array([1 + counts.totals.sum() for counts in self._classes])
        self._shares = class_sizes / class_sizes.sum()
        self._backoff = SharedBackoff([*non_toxic, *toxic], order)

    def probabilities(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the conditional probability of each n-gram's byte under the non-toxic and toxic models."""
        backoff_probs = self._backoff.probabilities(ngrams)
        pooled = self._backoff.levels[0]
        pseudocounts = np.stack(
            [
                (pooled.count_of(ngrams) > 0) + backoff_probs,
                pooled.varieties[pooled.node_of(ngrams)] + 1,
            ]
        )
        return [
            interpolate(counts, ngrams, backoff_probs, *share * pseudocounts)
            for counts, share in zip(self._classes, self._shares)
        ]

    def evidence(self, texts: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = flatten_bytes(letters_only(texts))
        word_offsets = np.r_[0, np.flatnonzero(data == SPACE) + 1]
        words = binary_array(data, word_offsets).dictionary_encode()
        ratios = sum_ngram_scores(
            words.dictionary, self._backoff.order, self._log_ratios
        )
        word_ids = words.indices.to_numpy()
        doc_offsets = np.searchsorted(word_offsets, offsets)
        word_counts = np.diff(doc_offsets)

        # Deduplicate each text's words and sort them by descending log-likelihood ratio.
        ids_by_ratio = np.argsort(-ratios)
        packed_keys = np.sort(
            np.repeat(np.arange(len(texts)), word_counts) << 32
            | np.argsort(ids_by_ratio)[word_ids]
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        doc_indices = packed_keys >> 32
        distinct_ratios = ratios[ids_by_ratio[packed_keys & 0xFFFFFFFF]]
        distinct_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        is_top_word = (
            np.arange(len(packed_keys)) - distinct_offsets[doc_indices]
            < _TOP_TOXIC_WORDS
        )
        excess = range_sums(
            np.maximum(distinct_ratios - _CHANCE_RATIO, 0), distinct_offsets
        )
        return {
            "mean_ratio": range_sums(ratios[word_ids], doc_offsets)
            / np.maximum(word_counts, 1),
            "worst_ratio": range_sums(distinct_ratios * is_top_word, distinct_offsets)
            / _TOP_TOXIC_WORDS,
            "excess_ratio": np.sqrt(excess / np.maximum(np.diff(distinct_offsets), 1)),
        }

    def _log_ratios(self, ngrams: np.ndarray) -> np.ndarray:
        non_toxic_probs, toxic_probs = self.probabilities(ngrams)
        return np.log(toxic_probs / non_toxic_probs)


class PerFoldCounts:
    """N-gram counts keyed by ``2 * fold + class``. Broadcast instead of the much larger models, which workers build."""

    def __init__(self, fold_counts: Mapping[int, CountArrays], order: int) -> None:
        self._counted, self._order = fold_counts, order
        self._latest: dict[int | None, ClassLanguageModels] = {}

    def models(self, held_out_fold: int | None = None) -> ClassLanguageModels:
        if held_out_fold not in self._latest:
            train_counts = {
                key: counts
                for key, counts in self._counted.items()
                if key // 2 != held_out_fold
            }
            non_toxic, toxic = (
                [counts for key, counts in train_counts.items() if key % 2 == label]
                for label in (0, 1)
            )
            self._latest = {
                held_out_fold: ClassLanguageModels(non_toxic, toxic, self._order)
            }
        return self._latest[held_out_fold]


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram counts for the class language models, and logistic regression coefficients for their features."""

    counts: PerFoldCounts
    slopes: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> Fields:
        features = self.counts.models().evidence(texts)
        score = _sigmoid(
            self.intercept
            + sum(
                slope * features[name]
                for slope, name in zip(self.slopes, _FEATURE_COLUMNS)
            )
        )
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            **features,
        }


def fit_toxicity_model(
    labeled_docs: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    doc_id: str = "doc_id",
    *,
    order: int = 6,
    max_training_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train on rows whose ``toxic`` label is 0 or 1, ignoring others. With no toxic rows, nothing is predicted toxic.

    Args:
        doc_id: ID column, used only for sampling.
        order: Maximum context length within a word, in bytes.
        max_training_bytes: Size limit for the sample of whole texts, half per class. Also bounds the model size.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}.")
    examples = labeled_docs.select(
        F.col(doc_id).alias("id"),
        F.col(toxic).try_cast("int").alias("label"),
        sanitize_text(text).alias("text"),
    )
    sample = bounded_sample(
        examples.filter("label in (0, 1)"), max_training_bytes
    ).withColumnRenamed("label", "toxic")
    # Assign duplicate texts to the same fold, so that no text is scored by a model trained on it.
    sample = materialize(
        sample.withColumn("fold", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)))
    )
    fold_counts = count_ngrams(_continuation_counts(sample), order, _words)
    broadcast_counts = sample.sparkSession.sparkContext.broadcast(
        PerFoldCounts(fold_counts, order)
    )

    def compute_held_out_features(fold: int) -> DataFrame:
        fold_df = sample.filter(F.col("fold") == fold)
        return map_blocks(
            fold_df,
            F.col("text"),
            lambda texts: broadcast_counts.value.models(fold).evidence(texts),
            _FEATURE_SCHEMA,
        )

    held_out = reduce(
        DataFrame.union, map(compute_held_out_features, range(_NUM_FOLDS))
    )
    labels, weights, *features = (
        c.to_numpy()
        for c in held_out.select("toxic", "weight", *_FEATURE_COLUMNS).toArrow()
    )
    broadcast_counts.destroy()
    return ToxicityModel(
        PerFoldCounts(fold_counts, order),
        *_fit_logistic(np.column_stack(features), labels, weights),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Score whole texts of any length, adding or overwriting these columns:

    - ``score``: the probability that the text is toxic, and ``predicted``: 1 if the score is at least 0.5, else 0.
    - ``mean_ratio``: the mean log-likelihood ratio (toxic vs. non-toxic) per word.
    - ``worst_ratio``: the same for the three most toxic distinct words.
    - ``excess_ratio``: the square root of the mean excess over the noise threshold, across distinct words.

    Null texts and texts with no letters get ratios of 0 and the corresponding score. Duplicate rows get the same
    score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"score double, predicted int, {_FEATURE_SCHEMA}"
    return map_blocks(
        docs,
        sanitize_text(text),
        lambda texts: broadcast_model.value.predict(texts),
        schema,
    )


def interpolate(
    counts: NgramCounts,
    ngrams: np.ndarray,
    backoff_probs: np.ndarray,
    pseudocounts: ArrayLike = 0,
    pseudocount_total: ArrayLike = 0,
) -> np.ndarray:
    """Return discounted relative frequencies with ``pseudocounts``, spreading the discount by ``backoff_probs``."""
    node = counts.node_of(ngrams)
    adjusted_counts = np.maximum(counts.count_of(ngrams) - DISCOUNT, 0) + pseudocounts
    total = counts.totals[node] + pseudocount_total
    mass = adjusted_counts + DISCOUNT * counts.varieties[node] * backoff_probs
    return np.divide(mass, total, out=backoff_probs.copy(), where=total > 0)


def _merge_counts(count_arrays: Sequence[CountArrays]) -> NgramCounts:
    empty = np.empty(0, np.int64)
    return NgramCounts(*map(np.concatenate, zip((empty, empty), *count_arrays)))


def _continuation_counts(sample: DataFrame) -> DataFrame:
    """Emit each class's words once per distinct preceding word, so that duplicates and boilerplate count only once.

    Bigrams that occur in multiple folds are assigned to an extra fold, which is never held out.
    """
    normalized = map_blocks(
        sample,
        F.col("text"),
        lambda texts: {"letters": letters_only(texts)},
        "letters binary",
    )
    words = normalized.selectExpr(
        "toxic", "fold", "split(string(letters), ' ') as word"
    )
    bigrams = words.selectExpr(
        "toxic",
        "fold",
        "inline(arrays_zip(word, array_prepend(word, ''))) as (word, before)",
    )
    label = F.expr(
        f"2 * if(min(fold) = max(fold), min(fold), {_NUM_FOLDS}) + toxic as label"
    )
    counts = (
        bigrams.filter("word != ''")
        .groupBy("toxic", "word", "before")
        .agg(label)
        .groupBy("label", "word")
        .count()
    )
    return counts.sortWithinPartitions("label", "word").selectExpr(
        "label", "repeat(word || ' ', int(count)) as text"
    )


def _words(texts: pa.Array) -> pa.Array:
    data, _ = flatten_bytes(letters_only(texts))
    return binary_array(data, np.r_[0, np.flatnonzero(data == SPACE) + 1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression by Newton's method with step halving, and return its slopes and intercept."""
    if len(np.unique(labels)) < 2:
        return np.zeros(features.shape[1]), float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = weights / weights.mean()

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _RIDGE / 2 * coefficients @ coefficients
        )

    estimate = np.zeros(design.shape[1])
    step = np.ones(design.shape[1])
    while np.abs(step).max() > 1e-8:
        probs = _sigmoid(design @ estimate)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(estimate)
        )
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - _RIDGE * estimate
        )
        while loss(estimate + step) > loss(estimate):
            step /= 2
        estimate += step
    slopes = estimate[:-1] / scale
    return slopes, float(estimate[-1] - slopes @ mean)
