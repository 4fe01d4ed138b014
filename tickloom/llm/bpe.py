"""Streaming byte-pair encoding (BPE), with a transducer for encoding and a state machine for decoding.

A merge list has a finite lookahead, beyond which later text cannot change a token (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder buffers a window of twice that size and emits tokens once final.
"""

import codecs
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.blocks import Fields, flatten_bytes, map_blocks
from tickloom.llm.columns import sanitize_text

# Unicode whitespace. No token crosses from non-whitespace into whitespace, so text can safely be split there.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_WORD_END = re.compile(f"(?<![{_SPACE}])[{_SPACE}]|\\Z")

# Pre-tokenizer boundaries and Unicode composition in the normalizer depend on fewer than this many characters.
_CONTEXT = 4

_CHARACTERS_AT_ONCE = 1 << 16
_IDS_AT_ONCE = 1 << 14
_REMEMBERED_STRINGS = 340_000
_LONGEST_REMEMBERED = 32
_NO_MERGE = 1 << 29


def encode_documents(
    docs: DataFrame, tokenizer_file: str, text: str = "text", *, decode: bool = False
) -> DataFrame:
    """Tokenize each document, adding or replacing ``n_tokens`` and ``token_ids`` (packed little-endian uint32).

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or padding. Null or
    empty text produces no tokens, and duplicate rows get identical ids. If ``decode`` is set, the same pass also adds
    the ``decoded`` column described in :func:`decode_documents`.
    """
    config = read_tokenizer(tokenizer_file)
    codec_bc = docs.sparkSession.sparkContext.broadcast(
        (Encoder(config), Decoder(config))
    )

    def encode_block(texts: pa.Array) -> Fields:
        encoder, decoder = codec_bc.value
        packed_ids = [b"".join(encoder.encode(text)) for text in texts.to_pylist()]
        decoded = (
            {"decoded": [decoder.decode(ids) for ids in packed_ids]} if decode else {}
        )
        return {
            "n_tokens": [len(ids) // 4 for ids in packed_ids],
            "token_ids": packed_ids,
            **decoded,
        }

    schema = "n_tokens long, token_ids binary" + (", decoded string" if decode else "")
    return map_blocks(docs, sanitize_text(text), encode_block, schema)


def decode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    token_ids: str = "token_ids",
    *,
    as_text: bool = False,
) -> DataFrame:
    """Add or replace the ``decoded`` column. Null ids decode to an empty string, and unknown ids are skipped.

    If the tokenizer file has no decoder, the output is the raw token strings joined by spaces. Set ``as_text`` to get
    the underlying text instead, with a space after each word.
    """
    decoder_bc = docs.sparkSession.sparkContext.broadcast(
        Decoder(read_tokenizer(tokenizer_file), as_text)
    )

    def decode_block(packed_ids: pa.Array) -> Fields:
        return {
            "decoded": [decoder_bc.value.decode(ids) for ids in packed_ids.to_pylist()]
        }

    return map_blocks(
        docs, F.coalesce(token_ids, F.lit(b"")), decode_block, "decoded string"
    )


def read_tokenizer(path: str) -> dict:
    """Load a byte-level BPE config in the ``tokenizers`` format and validate that it supports streaming."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError(f"{path} does not hold a plain BPE model.")
    if (
        last.get("type") != "ByteLevel"
        or last["add_prefix_space"]
        or not all(split.get("invert") for split in splits)
    ):
        raise ValueError(
            f"{path} does not split text into byte-level words at white space."
        )
    if any(
        token[opt]
        for token in config["added_tokens"]
        for opt in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError(f"{path} has added tokens that are not matched literally.")
    return config


def required_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of symbols that must follow a token before it is final.

    The last symbol is unstable because it may turn out to end a word. A merge with an unstable right side makes its
    left side unstable too, and each merge is applied once, in rank order. A single pass therefore finds, for each
    token, the maximum distance from the end at which it can start and still be the first unstable token.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    max_distance: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before a merge that makes one of them."
            )
        max_distance[left] = max(
            max_distance.get(left, 1), len(left) + max_distance.get(right, 1)
        )
        max_distance[left + right] = max(
            max_distance.get(left + right, 1), max_distance[left]
        )
    return max(max_distance.values(), default=1)


class MergeTransducer:
    """Incrementally merges each word's symbols into token ids, buffering at most ``capacity`` symbols."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        self._vocabulary = vocabulary
        self._word_end = word_end
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self.lookahead = required_lookahead(merges)
        self.capacity = self.lookahead + max(self.lookahead, *self._lengths.values())
        self._window = ""

    def feed(self, symbols: str) -> list[int]:
        """Consume more symbols of the current word and return the token ids that are now final."""
        stable_ids, consumed = [], 0
        while len(symbols) - consumed > (
            available := self.capacity - len(self._window)
        ):
            self._window += symbols[consumed : consumed + available]
            consumed += available
            for token in self._merge(
                [self._vocabulary[symbol] for symbol in self._window]
            ):
                if len(self._window) - self._lengths[token] < self.lookahead:
                    break
                stable_ids.append(token)
                self._window = self._window[self._lengths[token] :]
        self._window += symbols[consumed:]
        return stable_ids

    def finish(self) -> list[int]:
        """End the current word and return its remaining token ids."""
        window, self._window = self._window, ""
        if not window:
            return []
        return self._merge(
            [
                self._vocabulary[symbol]
                for symbol in (*window[:-1], window[-1] + self._word_end)
            ]
        )

    def _merge(self, tokens: list[int]) -> list[int]:
        get_rank = self._ranks.get
        ranks = [*map(get_rank, pairwise(tokens), repeat(_NO_MERGE)), _NO_MERGE]
        while (best_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(best_rank)
            del tokens[index], ranks[index]
            tokens[index] = token = self._merged[best_rank]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), _NO_MERGE)
            if index + 1 < len(tokens):
                ranks[index] = get_rank((token, tokens[index + 1]), _NO_MERGE)
        return tokens


class Encoder:
    """Streaming encoder that runs each word through the configured normalizer, pre-tokenizer and BPE merges."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._transducer = MergeTransducer(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._added = {
            token["content"]: _pack_token_ids([token["id"]])
            for token in config["added_tokens"]
        }
        self._added_or_end = re.compile(
            "|".join([*map(re.escape, sorted(self._added, reverse=True)), r"\Z"])
        )
        self._words, self._pieces = _BoundedCache(self._encode_word), _BoundedCache(
            self._encode_piece
        )

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield packed ids in chunks. Only runs of combining marks, which Unicode reorders, are buffered in full."""
        start = 0
        for added_match in self._added_or_end.finditer(text):
            while start < (stop := added_match.start()):
                end = _WORD_END.search(
                    text, min(start + _CHARACTERS_AT_ONCE, stop), stop
                ).start()
                if end - start > 2 * _CHARACTERS_AT_ONCE:
                    yield from self._encode_unspaced(text, start, end)
                else:
                    yield b"".join(
                        map(self._words.__getitem__, _WORD.findall(text, start, end))
                    )
                start = end
            yield self._added.get(added_match[0], b"")
            start = added_match.end()

    def _encode_unspaced(self, text: str, start: int, stop: int) -> Iterator[bytes]:
        """Encode a long span with no whitespace boundary in chunks. The transducer carries over incomplete pieces."""
        carry = ""
        while start < stop:
            end = self._next_seam(text, start + _CHARACTERS_AT_ONCE, stop)
            chunk = carry + self._normalize(text[start:end])
            carry = ""
            start = end
            packed_ids = []
            for symbols, (first, last) in self._splitter.pre_tokenize_str(chunk):
                if end < stop and last > len(chunk) - _CONTEXT:
                    cut = max(first, len(chunk) - 2 * _CONTEXT)
                    packed_ids.append(
                        _pack_token_ids(
                            self._transducer.feed(
                                symbols[: len(chunk[first:cut].encode())]
                            )
                        )
                    )
                    carry = chunk[cut:]
                    break
                # The first piece may continue one from the previous chunk, so it bypasses the cache.
                packed_ids.append(
                    self._pieces[symbols] if packed_ids else self._encode_piece(symbols)
                )
            yield b"".join(packed_ids)

    def _next_seam(self, text: str, start: int, stop: int) -> int:
        """Return the first index from ``start`` where both sides can be normalized separately, or ``stop`` if none."""

        def is_safe_boundary(index: int) -> bool:
            if unicodedata.category(text[index]).startswith("M"):
                return False
            before = text[max(0, index - _CONTEXT) : index]
            after = text[index : index + _CONTEXT]
            separate = self._normalize(before) + self._normalize(after)
            combined = self._normalize(before + after)
            return self._split(separate) == self._split(combined)

        return next(filter(is_safe_boundary, range(start, stop)), stop)

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _split(self, normalized: str) -> list[str]:
        return [symbols for symbols, _ in self._splitter.pre_tokenize_str(normalized)]

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            map(self._pieces.__getitem__, self._split(self._normalize(word)))
        )

    def _encode_piece(self, symbols: str) -> bytes:
        return _pack_token_ids(
            self._transducer.feed(symbols) + self._transducer.finish()
        )


class _BoundedCache(dict):
    """Two-generation memoization cache for short strings. Entries that go unused for a full generation are evicted."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self._compute, self._older = compute, {}

    def __missing__(self, key: str) -> bytes:
        result = self._older.get(key) or self._compute(key)
        if len(self) >= _REMEMBERED_STRINGS:
            self._older = dict(self)
            self.clear()
        if len(key) <= _LONGEST_REMEMBERED:
            self[key] = result
        return result


class Decoder:
    """Incrementally decodes token ids to text, buffering at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, config: dict, as_text: bool = False) -> None:
        model = config["model"]
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only byte-level decoders are supported.")
        use_raw_tokens = not (config["decoder"] or as_text)
        self._separator = b" " if use_raw_tokens else b""
        word_end = as_text and model["end_of_word_suffix"] or ""
        char_to_byte = _byte_alphabet()

        def token_to_bytes(token: str) -> bytes:
            stem = token.removesuffix(word_end)
            return (
                token.encode()
                if use_raw_tokens
                else bytes(map(char_to_byte.get, stem)) + b" " * (stem != token)
            )

        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        table = [
            self._separator + id_to_bytes[i] if i in id_to_bytes else b""
            for i in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(table, pa.large_binary())
        self._unfinished, self._started = b"", False

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the completed characters. Invalid UTF-8 is replaced with U+FFFD."""
        data = flatten_bytes(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )[0].tobytes()
        if data and not self._started:
            data, self._started = data[len(self._separator) :], True
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the input ended mid-character."""
        remainder, self._unfinished, self._started = self._unfinished, b"", False
        return remainder.decode(errors="replace")

    def decode(self, packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, "<u4", len(packed_ids) // 4)
        parts = [
            self.feed(ids[start : start + _IDS_AT_ONCE])
            for start in range(0, len(ids), _IDS_AT_ONCE)
        ]
        return "".join([*parts, self.finish()])


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Visible Latin-1 bytes represent themselves; the rest are numbered from U+0100."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {chr(byte): byte for byte in range(256)} | {
        chr(0x100 + index): byte for index, byte in enumerate(invisible)
    }
