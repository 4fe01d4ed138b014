import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    in_order,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df
from tickloom.llm import jobs
from tickloom.llm.language_id import fit_language_model, identify_language
from tickloom.llm.ngrams import bounded_sample

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def normalize_and_pad(text, order):
    letters = "".join(
        character if character.isalpha() else " " for character in text.lower()
    )
    return b"\xff" * order + "".join(f"{word} " for word in letters.split()).encode()


def ppm_bits_per_byte(training_texts, text, order):
    """Compute bits per byte with a byte-by-byte reference implementation of PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    for data in (normalize_and_pad(example, order) for example in training_texts):
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1

    data, bits = normalize_and_pad(text, order), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[i - length : i]] for length in range(order, -1, -1)),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[data[i]] or len(counts)) / total)
            if counts[data[i]]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits / (len(data) - order)


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference_ppm(spark, order):
    training = {
        lang: [generate_text(seed, 30, lang) for seed in range(4)] for lang in SYLLABLES
    }
    labelled_df = create_df(
        spark,
        [(0, text, lang) for lang, texts in training.items() for text in texts],
        LABELLED_SCHEMA,
    )
    texts = [
        *(generate_text(9, 25, lang).upper() for lang in SYLLABLES),
        "Wholly unseen: ψ, 中!",
        "a",
    ]

    predictions = in_order(
        identify_language(
            create_documents_df(spark, texts),
            fit_language_model(labelled_df, order=order),
        )
    )
    for text, row in zip(texts, predictions, strict=True):
        expected_bits, expected_lang = min(
            (ppm_bits_per_byte(examples, text, order), lang)
            for lang, examples in training.items()
        )
        assert (row["lang_pred"], row["bits_per_byte"]) == (
            expected_lang,
            pytest.approx(expected_bits),
        )


def test_long_text_is_scored_without_truncation(spark):
    model = fit_language_model(
        create_df(
            spark,
            [(0, generate_text(0, 500, lang), lang) for lang in SYLLABLES],
            LABELLED_SCHEMA,
        )
    )
    passage = generate_text(2, 1000, "south") + " "
    docs = create_documents_df(
        spark, [passage, passage * 400, generate_text(1, 9000) + passage * 200]
    )
    single, repeated, prefixed = in_order(identify_language(docs, model))
    assert repeated["bits_per_byte"] == pytest.approx(single["bits_per_byte"], rel=1e-2)
    assert prefixed["lang_pred"] == "south"


def test_ties_break_alphabetically_and_texts_without_letters_are_undetermined(spark):
    labelled_df = create_df(
        spark,
        [(0, "abc", "b"), (1, "abc", "a"), (2, "xyz", None), (3, "", "c")],
        LABELLED_SCHEMA,
    )
    predictions = identify_language(
        create_documents_df(spark, EDGE_CASE_TEXTS[:5]), fit_language_model(labelled_df)
    )
    actual = [(row["lang_pred"], row["score"]) for row in in_order(predictions)]
    assert actual == [("und", 0), ("und", 0), ("und", 0), ("a", 0.5), ("und", 0)]


def test_bounded_sample_respects_limit_and_keeps_all_rare_label_rows(spark):
    rows = [(i, "common", "x" * 1000) for i in range(3000)] + [
        (i, "rare", "y") for i in range(9)
    ]
    sample = bounded_sample(
        create_df(spark, rows, "id bigint, label string, text string"), 200_000
    ).collect()
    label_counts = Counter(row.label for row in sample)
    assert label_counts["rare"] == 9 and 85 <= label_counts["common"] <= 100
    assert sum(row.weight for row in sample) == pytest.approx(len(rows))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    pairs = list(
        zip(
            in_order(jobs.document_languages(spark, sample_dir)),
            read_sample_rows(sample_dir),
            strict=True,
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        for row, doc in pairs
    )
    assert all(0 <= row["score"] <= 1 for row, _ in pairs)
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
