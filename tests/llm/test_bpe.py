import hashlib
import os
import random
import struct
import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    in_order,
    create_documents_df,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tickloom.llm import bpe, jobs
from tickloom.llm.bpe import (
    Decoder,
    Encoder,
    MergeTransducer,
    decode_documents,
    encode_documents,
    read_tokenizer,
)

BYTE_LEVEL_TOKENIZER_FILE = os.path.join(
    os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
)

SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|"]
TEXT_FRAGMENTS = st.sampled_from(
    [*SPECIAL_TOKENS, "'s", "'LL", " ", "  ", "\n", "\x1c", "\x85", "Σ", "\u0301"]
)
TEXTS = st.lists(
    TEXT_FRAGMENTS | st.text(max_size=6) | st.text("aeinst1", max_size=12)
).map("".join)
# Contractions, combining marks that compose or reorder, Hangul jamo, and a capital that lowercases to two code points.
BOUNDARY_FRAGMENTS = st.sampled_from(
    [
        *"'ls!=e1中İ \n\u0301\u0323\u0338\u1100\u1161\u11a8",
        "'ll",
        "'re",
        SPECIAL_TOKENS[0],
    ]
)
REPEATED_FRAGMENT_TEXTS = st.lists(
    st.builds(str.__mul__, BOUNDARY_FRAGMENTS, st.sampled_from([1, 1, 1, 2, 7, 20])),
    min_size=8,
).map("".join)


@pytest.fixture(
    scope="module",
    params=[jobs.default_tokenizer_file(), BYTE_LEVEL_TOKENIZER_FILE],
    ids=os.path.basename,
)
def coders(request):
    config = read_tokenizer(request.param)
    return Encoder(config), Decoder(config), Tokenizer.from_file(request.param)


def assert_matches_reference_tokenizer(coders, text):
    encoder, decoder, reference = coders
    packed = b"".join(encoder.encode(text))
    expected = reference.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed, "<u4").tolist() == expected
    assert decoder.decode(packed) == reference.decode(
        expected, skip_special_tokens=False
    )


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_arbitrary_text_matches_reference_tokenizer(coders, text):
    assert_matches_reference_tokenizer(coders, text)


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ha", "etaoinshr", "=-_.!*", "中文字", "\U0001f602\U0001f62d", "ab \n"],
)
def test_words_longer_than_window_match_reference_tokenizer(coders, alphabet):
    length = 70_001 if " " in alphabet else 5001
    assert_matches_reference_tokenizer(
        coders, "".join(random.Random(0).choices(alphabet, k=length))
    )


@settings(max_examples=600, deadline=None)
@given(text=REPEATED_FRAGMENT_TEXTS | TEXTS, at_once=st.integers(1, 12))
def test_token_ids_are_independent_of_chunk_boundaries(coders, text, at_once):
    with patch.object(bpe, "_CHARACTERS_AT_ONCE", at_once):
        assert_matches_reference_tokenizer(coders, text)


@pytest.mark.parametrize("unit", ["ab", "a1", "中文。", "!", " "])
def test_memory_is_bounded_for_text_without_word_boundaries(coders, unit):
    encoder, _, _ = coders

    def measure_peak_bytes(text):
        tracemalloc.start()
        try:
            assert max(map(len, encoder.encode(text))) < 8000
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    with patch.object(bpe, "_CHARACTERS_AT_ONCE", 256):
        # Discard the first run, which warms up the encoder's cache and the interpreter's free lists.
        _, short_peak, long_peak = (
            measure_peak_bytes(unit * repeats) for repeats in (1000, 1000, 30_000)
        )
    assert long_peak < 2 * short_peak


def test_merge_chain_requires_full_lookahead():
    # Each merge consumes the right symbol of the next merge, so the last letter determines every preceding token.
    letters = "abcdefghij"
    merges = [(letters[i - 1], letters[i]) for i in range(len(letters) - 1, 0, -1)]
    vocab = [*letters, *map("".join, merges)]
    transducer = MergeTransducer({token: i for i, token in enumerate(vocab)}, merges)
    assert transducer.lookahead == len(letters)

    emitted = []
    for n_fed, symbol in enumerate((letters + letters[:-1]) * 20, 1):
        emitted += [vocab[token_id] for token_id in transducer.feed(symbol)]
        assert n_fed - len("".join(emitted)) <= transducer.capacity
    assert (
        emitted + [vocab[token_id] for token_id in transducer.finish()]
        == "ab cd ef gh ij a bc de fg hi".split() * 20
    )


def test_incremental_decoding_handles_split_and_invalid_utf8():
    decoder = Decoder(read_tokenizer(BYTE_LEVEL_TOKENIZER_FILE))
    reference = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_FILE)
    valid_ids = reference.encode("é中\U0001f9ff!").ids
    for ids in (
        valid_ids,
        valid_ids[:-2],
        [10**6, 5],
        *np.random.default_rng(0).integers(90, 256, (200, 9)).tolist(),
    ):
        assert "".join(
            decoder.feed(np.array([token_id])) for token_id in ids
        ) + decoder.finish() == reference.decode(ids)


def test_stored_token_ids_decode_to_text(spark):
    def round_trip(texts, tokenizer_file):
        encoded_df = encode_documents(create_documents_df(spark, texts), tokenizer_file)
        stored_df = encoded_df.withColumn(
            "token_ids", F.when(F.col("text").isNotNull(), F.col("token_ids"))
        )
        return collect_column(
            decode_documents(stored_df, tokenizer_file, as_text=True), "decoded"
        )

    assert round_trip(EDGE_CASE_TEXTS, BYTE_LEVEL_TOKENIZER_FILE) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert round_trip(["Größer  als\n中文"], jobs.default_tokenizer_file()) == [
        "größer als 中文 "
    ]


def test_digests_match_reference_tokenizer(spark, sample_dir, tmp_path):
    reference = Tokenizer.from_file(jobs.default_tokenizer_file())
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(doc["text"] for doc in read_sample_rows(sample_dir)),
    ]
    for text, row in zip(
        texts,
        in_order(jobs.token_digests(spark, write_documents(tmp_path, texts))),
        strict=True,
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert list(row.values())[1:] == [
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        ]
