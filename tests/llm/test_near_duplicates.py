import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df
from tickloom.llm import jobs, jobs_sql
from tickloom.llm.meetings import BOTH_SIDES, GUEST, HOST, assign_to_tiles
from tickloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tickloom.llm.signatures import (
    SIGNATURE_LENGTH,
    SYMBOL,
    MultiIndex,
    pairwise_distances,
    hash_shingles,
    signature,
)
from tickloom.operators import joins


def make_word_range(prefix, start, end):
    return [f"{prefix}{i}" for i in range(start, end)]


def brute_force_duplicate_groups(texts, percent=75):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= percent * len(
            shingles[i] | shingles[j]
        ):
            new_root, old_root = sorted((roots[i], roots[j]))
            roots = [new_root if root == old_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_edge_case_corpus():
    rng, texts = random.Random(4), []
    for pair in range(25):
        # One pair exactly at the Jaccard similarity threshold and one just below it.
        texts += [
            make_word_range(f"at{pair}_", 0, 74),
            make_word_range(f"at{pair}_", 10, 84),
        ]
        texts += [
            make_word_range(f"under{pair}_", 0, 74),
            make_word_range(f"under{pair}_", 10, 85),
        ]
    texts += [make_word_range("chain", 9 * step, 9 * step + 100) for step in range(40)]
    texts += [
        make_word_range("passage", 0, 80)
        + make_word_range(f"own{i}_", 0, rng.randint(10, 30))
        for i in range(90)
    ]
    for i in range(150):
        variant = make_word_range("base", 0, 120)
        for position in rng.sample(range(120), rng.randint(2, 3)):
            variant[position] = f"edit{i}"
        texts.append(variant)
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "A b  C",
        "a B\nc",
        "É",
        "é",
        *("a " * n for n in (4, 5, 6)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "percent, block_documents, broadcast_rows",
    [(75, 500, 10**6), (75, 7, 0), (60, 40, 10**6)],
)
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, percent, block_documents, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts = make_edge_case_corpus()
    groups_df = find_near_duplicates(
        create_documents_df(spark, texts),
        min_percent=percent,
        block_documents=block_documents,
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts, percent))


def test_near_duplicate_job_matches_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_dir), expected)


def test_signatures_within_radius_always_share_index_key():
    index = MultiIndex.for_similarity(0.75)
    rng = np.random.default_rng(0)
    chunk_endpoints = [
        position
        for position in range(SIGNATURE_LENGTH)
        if position % index.width in (0, index.width - 1)
    ]
    mismatches = [np.delete(chunk_endpoints, i) for i in range(len(chunk_endpoints))]
    mismatches += [rng.permutation(SIGNATURE_LENGTH)[: index.radius] for _ in range(50)]
    assert {len(positions) for positions in mismatches} == {index.radius}

    signatures = np.array(
        [
            np.isin(range(SIGNATURE_LENGTH), positions)
            for positions in ([], chunk_endpoints, *mismatches)
        ],
        SYMBOL,
    )
    base_keys, distant_keys, *neighbor_key_sets = map(set, index.keys(signatures))
    assert (
        all(base_keys & keys for keys in neighbor_key_sets)
        and not base_keys & distant_keys
    )


def test_signature_distances_are_binomial():
    def make_signature(prefix, start):
        return signature(
            hash_shingles(
                " ".join(make_word_range(prefix, start, start + 74)).encode(), 5
            )
        )[np.newaxis]

    distances = np.array(
        [
            pairwise_distances(
                make_signature(f"w{pair}_", 0), make_signature(f"w{pair}_", 10)
            )
            for pair in range(2000)
        ],
        float,
    )
    assert (distances.mean(), distances.var()) == pytest.approx(
        (SIGNATURE_LENGTH * 0.25, SIGNATURE_LENGTH * 0.25 * 0.75), rel=0.1
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    bucket_sides = [(1, BOTH_SIDES)] * 50 + [(2, HOST)] * 30 + [(2, GUEST)] * 45
    rows = [(bucket, side, i, i, 1) for i, (bucket, side) in enumerate(bucket_sides)]
    members_df = create_df(
        spark,
        rows,
        "meeting bigint, side int, id bigint, component bigint, weight bigint",
    )
    tiles_df = (
        assign_to_tiles(members_df, 10)
        .groupBy("tile")
        .agg(F.collect_list(F.struct("id", "side")))
    )
    tiles = [members for _, members in tiles_df.collect()]
    pair_counts = Counter(
        (a.id, b.id)
        for tile in tiles
        for a, b in combinations(sorted(tile), 2)
        if a.side | b.side == BOTH_SIDES
    )
    assert pair_counts == Counter(
        [
            *combinations(range(50), 2),
            *((a, b) for a in range(50, 80) for b in range(80, 125)),
        ]
    )
    assert max(map(len, tiles)) <= 35


def test_deduplication_keeps_one_row_per_group_with_edge_case_ids(spark):
    text_a = generate_text(0, 80)
    text_b = generate_text(1, 80)
    rows = [(7, text_a), (-3, f"{text_a} more"), (-3, f"{text_a} more")]
    rows += [(2**62, text_b), (2**62 + 1, text_b), (None, text_a), (5, None)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string").withColumn(
        "kept", F.create_map(F.lit(1), F.lit(2))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.drop("kept"),
        [(-3, f"{text_a} more"), (2**62, text_b), (None, text_a), (5, None)],
    )
