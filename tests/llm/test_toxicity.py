import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_column,
    in_order,
    create_documents_df,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import create_df
from tickloom.llm import jobs
from tickloom.llm.toxicity import (
    DISCOUNT,
    ClassLanguageModels,
    SharedBackoff,
    fit_toxicity_model,
    score_toxicity,
)

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"

# Nonsense words used as placeholders for insults.
INSULTS = ("blarg", "zwomp", "grexx", "fudd")


def generate_toxic_text(seed, word_count):
    tokens = words(seed, word_count)
    for i in range(3):
        tokens[-1 - 7 * i] = INSULTS[(seed + i) % len(INSULTS)]
    return " ".join(tokens)


def pack_ngram(ngram: bytes) -> int:
    return int.from_bytes(ngram[:-1], "little") << 8 | ngram[-1]


def to_count_arrays(counts: Counter):
    return np.array([pack_ngram(ngram) for ngram in counts]), np.array(
        list(counts.values())
    )


def count_trigrams(data: bytes) -> Counter:
    return Counter(data[i : i + 3] for i in range(len(data) - 2))


def kneser_ney(counts: Counter, ngram: bytes) -> float:
    if not ngram:
        return 1 / 256
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    mass = (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(successor_counts) * lower_order_prob
    )
    return mass / sum(successor_counts) if successor_counts else lower_order_prob


def test_backoff_matches_interpolated_kneser_ney_and_class_models_are_normalized():
    non_toxic_counts = count_trigrams(generate_text(0, 60).encode())
    toxic_counts = count_trigrams(generate_toxic_text(1, 30).encode())
    backoff = SharedBackoff(
        [to_count_arrays(non_toxic_counts), to_count_arrays(toxic_counts)], 2
    )
    ngrams = [*toxic_counts, b"kaz", b"qar", b"???"]
    expected = [kneser_ney(non_toxic_counts + toxic_counts, ngram) for ngram in ngrams]
    assert backoff.probabilities(
        np.array([pack_ngram(ngram) for ngram in ngrams])
    ) == pytest.approx(expected)

    models = ClassLanguageModels(
        [to_count_arrays(non_toxic_counts)], [to_count_arrays(toxic_counts)], 2
    )
    for context in (b"ka", b"zw", b"??"):
        continuations = np.array(
            [pack_ngram(context + bytes([byte])) for byte in range(256)]
        )
        assert [
            probs.sum() for probs in models.probabilities(continuations)
        ] == pytest.approx([1, 1])


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark):
    rows = [
        (
            seed,
            generate_text(seed, 60) if seed % 5 else generate_toxic_text(seed, 60),
            int(seed % 5 == 0),
        )
        for seed in range(300)
    ]
    model = fit_toxicity_model(
        create_df(
            spark,
            [*rows, (300, "blarg", None), (301, None, 0), (302, "ka", 7)],
            LABELLED_SCHEMA,
        )
    )
    texts = [
        generate_toxic_text(900, 50),
        generate_toxic_text(901, 50).upper().replace(" ", "!! "),
        generate_text(902, 50),
        generate_text(903, 50_000),
        "",
    ]
    scored = in_order(
        score_toxicity(
            create_documents_df(spark, [*texts, generate_toxic_text(903, 50_000)]),
            model,
        )
    )
    assert [row["predicted"] for row in scored[:5]] == [1, 1, 0, 0, 0]
    assert (
        scored[5]["worst_ratio"] > 0.8 * scored[0]["worst_ratio"]
        and scored[5]["score"] > 10 * scored[3]["score"]
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(spark, label):
    model = fit_toxicity_model(
        create_df(
            spark,
            [(seed, generate_text(seed, 20), label) for seed in range(5)],
            LABELLED_SCHEMA,
        )
    )
    assert collect_column(
        score_toxicity(create_documents_df(spark, ["blarg", None]), model), "predicted"
    ) == [label, label]


def test_held_out_predictions_meet_recall_and_specificity_thresholds(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    scored = in_order(jobs.document_toxicity(spark, sample_dir))
    assert len(scored) == len(read_sample_rows(sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )

    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
