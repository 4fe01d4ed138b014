import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_documents_df,
    words,
)
from tests.support import create_df
from tickloom.llm.fingerprints import (
    CHARACTER_PATTERN,
    SLOT_DIGITS,
    add_fingerprints,
    likeness,
)


def similarity_to_first(spark, texts, **options):
    fingerprints = collect_column(
        add_fingerprints(create_documents_df(spark, texts), **options), "fingerprint"
    )
    pairs_df = create_df(
        spark,
        [(i, fingerprints[0], other) for i, other in enumerate(fingerprints)],
        "doc_id int, a string, b string",
    )
    return collect_column(
        pairs_df.withColumn("likeness", likeness("a", "b")), "likeness"
    )[1:]


def collision_probability(left_text, right_text, k):
    """Return the probability that two occurrence-numbered k-mers from the union are in both texts in the same order."""

    def get_kmer_positions(text):
        kmers = [text[i : i + k] for i in range(len(text) - k + 1)]
        return {(kmer, kmers[:i].count(kmer)): i for i, kmer in enumerate(kmers)}

    left = get_kmer_positions(left_text)
    right = get_kmer_positions(right_text)
    shared = [right[kmer] for kmer in left if kmer in right]
    concordant_pairs = sum(
        first < second for i, first in enumerate(shared) for second in shared[i + 1 :]
    )
    union_size = len(left.keys() | right.keys())
    return concordant_pairs / (union_size * (union_size - 1) / 2)


def test_similarity_approximates_exact_collision_probability(spark):
    rng = np.random.default_rng(3)
    text = "".join(rng.choice(list("ACGT"), 1500))
    mutated = "".join(
        rng.choice(list("ACGT")) if rng.random() < 0.05 else letter for letter in text
    )
    variants = [mutated, text[750:] + text[:750], text[:1100], text + text[:700]]
    similarities = similarity_to_first(
        spark, [text, *variants], k=6, slots=1024, symbol_pattern=CHARACTER_PATTERN
    )
    assert similarities == pytest.approx(
        [collision_probability(text, variant, 6) for variant in variants], abs=0.07
    )


def test_similarity_reflects_order_and_repeats_unlike_plain_minhash(spark):
    texts = ["a" * 300 + "b" * 300, "b" * 300 + "a" * 300, "a" * 100 + "b" * 100]
    swapped, shorter = similarity_to_first(
        spark, texts, k=1, slots=512, symbol_pattern=CHARACTER_PATTERN
    )
    assert (swapped, shorter) == pytest.approx((1 / 2, 1 / 9), abs=0.1)
    assert (
        similarity_to_first(
            spark, texts, k=1, tuple_size=1, symbol_pattern=CHARACTER_PATTERN
        )[0]
        == 1
    )


def test_similarity_decreases_with_more_edits(spark):
    original = words(0, 2000)
    replacements = words(1, 2000, "south")
    similarities = similarity_to_first(
        spark,
        [
            " ".join(original[: 2000 - n] + replacements[:n])
            for n in (0, 0, 200, 800, 2000)
        ],
    )
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] == 0
    )


def test_only_equal_texts_have_equal_fingerprints(spark):
    fingerprints = collect_column(
        add_fingerprints(
            create_documents_df(spark, EDGE_CASE_TEXTS * 2).repartition(3)
        ),
        "fingerprint",
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {64 * SLOT_DIGITS}
