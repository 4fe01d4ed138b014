import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    create_documents_df,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tickloom.llm import jobs
from tickloom.llm.columns import WORD_PATTERN
from tickloom.llm.repetition import apply_quality_rules, lcp_array, suffix_array


def brute_force_repetition(text):
    words = re.findall(WORD_PATTERN, text)

    def find_repeat_starts(length):
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        counts = Counter(ngrams)
        return [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]

    covered_positions = {
        start + offset for start in find_repeat_starts(5) for offset in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered_positions),
        "base_failed": len(words) < 10
        or 100 * len(covered_positions) > 20 * len(words),
        "covered_fraction": sum(len(words[i]) for i in covered_positions)
        / max(1, sum(map(len, words))),
    }
    return metrics, find_repeat_starts


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    order = suffix_array(np.array(symbols, np.int64))
    assert [symbols[i:] for i in order] == suffixes
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert lcp_array(np.array(symbols, np.int64), order).tolist() == expected_lcp


def test_repetition_metrics_match_brute_force(spark, sample_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "a b c d e", "ab", "cd", "é " * 6]
    texts += [doc["text"] for doc in read_sample_rows(sample_dir)]
    rows = in_order(jobs.repetition_verdicts(spark, write_documents(tmp_path, texts)))
    for text, row in zip(texts, rows, strict=True):
        metrics, find_repeat_starts = brute_force_repetition(text or "")
        longest = row["longest_repeat"]
        assert metrics.items() <= row.items()
        assert not find_repeat_starts(max(longest + 1, 5)) and (
            not longest or find_repeat_starts(longest)
        )
        assert row["kept"] == (
            not row["base_failed"] and row["covered_fraction"] <= 0.3 and longest <= 100
        )


def test_each_threshold_rejects_independently(spark):
    def repeat_with_filler(passage, filler_count):
        return f"{passage} {' '.join(map(str, range(filler_count)))} {passage}"

    at_threshold = [
        repeat_with_filler(generate_text(0, 100), 2000),
        repeat_with_filler("a b c d e", 40),
    ]
    long_words = " ".join(letter * 30 for letter in "abcde")
    over_threshold = [
        repeat_with_filler(generate_text(0, 101), 2000),
        repeat_with_filler(long_words, 60),
        repeat_with_filler("a b c d e", 39),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, at_threshold + over_threshold)
    )
    flags = [(row["base_failed"], row["kept"]) for row in in_order(result_df)]
    assert flags == [
        (False, True),
        (False, True),
        (False, False),
        (False, False),
        (True, False),
    ]


def test_spans_use_code_point_offsets_and_long_run_forms_one_span(spark):
    text = "é \U0001f600 a b c d ö x a b  c d ö y"
    short_doc, long_doc = in_order(
        apply_quality_rules(create_documents_df(spark, [text, "ü " * 600_000]))
    )
    assert [
        text[span["start"] : span["end"]] for span in short_doc["repeat_spans"]
    ] == ["a b c d ö", "a b  c d ö"]
    assert (long_doc["longest_repeat"], long_doc["repeat_spans"]) == (
        599_999,
        [{"start": 0, "end": 1_199_999}],
    )
