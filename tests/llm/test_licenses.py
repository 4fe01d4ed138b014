import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    in_order,
    create_documents_df,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tickloom.llm import jobs
from tickloom.llm.license_templates import DEFAULT_TEMPLATES
from tickloom.llm.licenses import scan_licenses

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_base_phrases_match_brute_force_search(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC_BY cc cc-by by, ALL\nrights...RESERVED general public license",
        "rights reserved all rights",
        "by cc",
        "général public license, all rights reserved, GENERAL PUBLİC LICENSE, cc by4, all the rights reserved",
        f"{generate_text(0, 100_000)} cc by",
        *(doc["text"] for doc in read_sample_rows(sample_dir)),
    ]
    for text, row in zip(
        texts,
        in_order(jobs.license_findings(spark, write_documents(tmp_path, texts))),
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (i, " ".join(words[i : i + n]))
            for n in (2, 3)
            for i in range(len(words) - n + 1)
        )
        matches = {
            i: BASE_PHRASES[ngram] for i, ngram in ngrams if ngram in BASE_PHRASES
        }
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_every_template_fully_matches_its_own_text(spark):
    texts = [
        f"{generate_text(0, 7)} {template_text} {generate_text(1, 7)}"
        for _, template_text in DEFAULT_TEMPLATES
    ]
    for i, matches in enumerate(
        collect_column(
            scan_licenses(create_documents_df(spark, texts)), "license_matches"
        )
    ):
        assert {
            "word": 7,
            "template": i,
            "label": DEFAULT_TEMPLATES[i][0],
            "score": 1,
        } in matches


def test_key_phrases_are_required_and_other_words_only_increase_score(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "Licensed under the Apache License, Version 1.1",
        "Apache License, which we took up a long time after release 2.0",
        "Released under the supervision of MIT, a license office",
    ]
    full_match, partial_match, *unmatched = in_order(
        scan_licenses(create_documents_df(spark, texts))
    )
    assert full_match["licenses"] == partial_match["licenses"] == ["apache-2.0"]
    assert 0 < partial_match["score"] < full_match["score"] == 1
    assert [row["licenses"] for row in unmatched] == [[], [], []]


def test_rare_words_have_higher_weight(spark):
    docs = create_documents_df(
        spark, ["rare house terms", "house terms common", *["common"] * 30]
    )
    scanned_df = scan_licenses(docs, templates=[("house", "rare [house terms] common")])
    rare_score, common_score, *_ = collect_column(scanned_df, "score")
    assert rare_score > 0.95 > common_score


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_documents_df(spark, []), templates=[("vague", "some words")]
        )
