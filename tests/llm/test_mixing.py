from collections import Counter

import numpy as np
import pytest

from tests.llm.support import read_sample_rows
from tests.support import create_df, collect_sorted_rows
from tickloom.llm import jobs
from tickloom.llm.mixing import mix_sources, mixing_exponent
from tickloom.operators import joins

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, size int"
SIZES = np.array([1_000, 30_000, 900_000])
COUNTS = np.array([3, 2, 1])
TOTAL_TOKENS = int(SIZES @ COUNTS)


def weights_for_exponent(exponent):
    raw_weights = np.repeat(SIZES, COUNTS) ** exponent
    return raw_weights / raw_weights.sum()


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 3000 + ["books"] * 600 + [None] * 150
    rows = [
        (doc_id, "text", source, 5 + doc_id % 11)
        for doc_id, source in enumerate(sources)
    ]
    return create_df(
        spark,
        [*rows, (-1, "text", "weightless", None), (-2, "text", "weightless", -4)],
        SIZED_DOCUMENTS_SCHEMA,
    )


def test_exponent_meets_entropy_target_exactly():
    weights = weights_for_exponent(
        mixing_exponent(SIZES, COUNTS, TOTAL_TOKENS, min_entropy=0.7, max_epochs=1000)
    )
    assert -weights @ np.log(weights) == pytest.approx(0.7 * np.log(6))
    assert (
        mixing_exponent(SIZES, COUNTS, TOTAL_TOKENS, min_entropy=0.1, max_epochs=1000)
        == 1
    )


def test_max_epochs_takes_precedence_over_entropy_target():
    weights = weights_for_exponent(
        mixing_exponent(SIZES, COUNTS, TOTAL_TOKENS, min_entropy=1, max_epochs=3)
    )
    assert weights[0] * TOTAL_TOKENS == pytest.approx(3000)
    with pytest.raises(ValueError, match="cannot be met"):
        mixing_exponent(
            SIZES, COUNTS, 3 * TOTAL_TOKENS + 1, min_entropy=1, max_epochs=3
        )


def test_sources_fill_quotas_epoch_by_epoch_and_are_evenly_interleaved(skewed):
    mix = (
        mix_sources(
            skewed, tokens="size", budget=30_000, min_entropy=0.9, max_epochs=10
        )
        .toPandas()
        .fillna("none")
    )
    weights = mix.groupby("source").source_weight.first()
    assert list(weights.index) == ["books", "none", "web"]
    assert -weights @ np.log(weights) == pytest.approx(0.9 * np.log(3))
    assert (
        ((weights * 30_000).round() - mix.groupby("source").n_tokens.sum())
        .between(0, 14)
        .all()
    )

    epoch_stats = mix.groupby(["source", "doc_id"]).epoch.agg(["size", "max"])
    assert (epoch_stats["size"] == epoch_stats["max"] + 1).all()
    assert (
        epoch_stats["size"].groupby("source").agg(np.ptp).max() == 1
        and epoch_stats["size"].max() > 2
    )
    assert mix.position.between(0, 1, "left").all()
    prefix_tokens = mix[mix.position < 0.3].groupby("source").n_tokens.sum()
    assert (prefix_tokens / prefix_tokens.sum()).to_numpy() == pytest.approx(
        weights.to_numpy(), abs=0.04
    )


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(skewed, monkeypatch):
    def collect_mix(docs, seed):
        return collect_sorted_rows(
            mix_sources(docs, tokens="size", seed=seed).select(
                "doc_id", "epoch", "position"
            )
        )

    expected = collect_mix(skewed, 0)
    assert collect_mix(skewed, 1) != expected
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert collect_mix(skewed.repartition(7), 0) == expected


def test_balanced_sources_are_sampled_exactly_once(spark, sample_dir):
    counts = Counter(
        (row.doc_id, row.n_tokens)
        for row in jobs.source_mix(spark, sample_dir).collect()
    )
    assert counts == Counter(
        (doc["doc_id"], len(doc["text"].split()))
        for doc in read_sample_rows(sample_dir)
    )
