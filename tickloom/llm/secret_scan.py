"""Detect and mask credentials using known patterns and the entropy of candidate strings."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.blocks import Fields, map_blocks
from tickloom.llm.columns import sanitize_text


class CharacterClass(NamedTuple):
    """A character set used in keys, with a window size and an entropy threshold in bits per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


class Secret(NamedTuple):
    """A finding with code point offsets. The secret value begins at ``value_start``, after any assignment prefix."""

    kind: str
    start: int
    end: int
    value_start: int


# Narrowest class first. About 95% of random windows reach their class's threshold, and one is enough to flag a key.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 20, 3.0),
    CharacterClass("entropy_upper", "0-9A-Z", 20, 3.5),
    CharacterClass("entropy_lower", "0-9a-z", 20, 3.5),
    CharacterClass("entropy_mixed", r"0-9A-Za-z+/_\-", 20, 3.75),
)

# High-entropy strings that are not secrets: UUIDs, integrity hashes, placeholders and sequential characters.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678",
)

# Each entry is (kind, regex whose capture group is the secret, minimum length of that group).
_KNOWN_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
KNOWN_KINDS = tuple(kind for kind, _, _ in _KNOWN_SECRET_PATTERNS)

# Words, numbers, paths and identifiers rarely switch between letters and digits or from lowercase to uppercase.
_CHAR_CLASS_TRANSITION = re.compile(
    r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
)
_MIN_TRANSITIONS_PER_CHARACTER = 0.25

_FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, value_start: long>>, masked_text string"


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Scan texts for secrets, adding or replacing the ``secrets`` and ``masked_text`` columns.

    ``secrets`` is an array of :class:`Secret` structs sorted by start, with ties in the order the kinds are listed
    here. The known patterns are always reported: ``assign`` (a value assigned to a password, secret, token or API key),
    ``access`` (a cloud access key) and ``hex`` (32 or more hexadecimal digits). A run of characters from one of the
    ``classes`` is also reported if it has a random-looking window, unless an earlier finding covers it or the
    surrounding candidate string contains a match for an ``allow_list`` pattern.

    ``masked_text`` replaces every secret with ``mask``. It is null if there are no secrets, including for null and
    empty texts. Rows are scanned independently in linear time, so duplicate rows have the same findings.
    """
    scanner = SecretScanner(classes, allow_list)

    def scan_block(block: pa.Array) -> Fields:
        texts = pc.if_else(scanner.may_hold_secrets(block), block, "").to_pylist()
        findings = [scanner.find(text) if text else [] for text in texts]
        masked = [
            _mask_text(text, secrets, mask) if secrets else None
            for text, secrets in zip(texts, findings)
        ]
        return {"secrets": findings, "masked_text": masked}

    return map_blocks(docs, sanitize_text(text), scan_block, _FINDINGS_SCHEMA)


class SecretScanner:
    """Compiled detection rules for :func:`scan_secrets`."""

    def __init__(
        self, classes: Sequence[CharacterClass], allow_list: Sequence[str]
    ) -> None:
        if not classes:
            raise ValueError("At least one character class is needed.")
        self._forms = [
            (kind, re.compile(pattern, re.ASCII), length)
            for kind, pattern, length in _KNOWN_SECRET_PATTERNS
        ]
        self._classes = [
            (
                char_class,
                re.compile(f"[{char_class.characters}]{{{char_class.window},}}"),
            )
            for char_class in classes
        ]
        all_characters = "".join(char_class.characters for char_class in classes)
        self._candidate = re.compile(
            f"[{all_characters}]{{{min(char_class.window for char_class in classes)},}}"
        )
        self._allowed = [re.compile(pattern) for pattern in allow_list]

    def may_hold_secrets(self, texts: pa.Array) -> pa.Array:
        """Return a mask of the texts containing a known pattern or candidate string, using one vectorized pass."""
        patterns = [self._candidate, *(pattern for _, pattern, _ in self._forms)]
        return pc.match_substring_regex(
            texts, "|".join(pattern.pattern for pattern in patterns)
        )

    def find(self, text: str) -> list[Secret]:
        secrets = [
            Secret(kind, *match.span(), match.start(1))
            for kind, pattern, min_length in self._forms
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = bytearray(len(text))
        for secret in secrets:
            covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
        for secret in self._random_runs(text):
            if covered.find(0, secret.start, secret.end) >= 0:
                covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
                secrets.append(secret)
        return sorted(secrets, key=lambda secret: secret.start)

    def _random_runs(self, text: str) -> Iterator[Secret]:
        for candidate in self._candidate.finditer(text):
            if any(pattern.search(candidate[0]) for pattern in self._allowed):
                continue
            for char_class, pattern in self._classes:
                for run in pattern.finditer(text, *candidate.span()):
                    if _looks_random(run[0], char_class):
                        yield Secret(char_class.kind, *run.span(), run.start())


def window_entropies(string: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, updating two counts per step."""
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts: Counter[str] = Counter()
    term_sum = 0.0
    for end, incoming in enumerate(string, 1):
        counts[incoming] += 1
        term_sum += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end >= window:
            yield (terms[window] - term_sum) / window
            outgoing = string[end - window]
            counts[outgoing] -= 1
            term_sum += terms[counts[outgoing]] - terms[counts[outgoing] + 1]


def _looks_random(run: str, char_class: CharacterClass) -> bool:
    window = char_class.window
    return any(
        entropy >= char_class.min_bits
        and len(_CHAR_CLASS_TRANSITION.findall(run, start, start + window))
        >= _MIN_TRANSITIONS_PER_CHARACTER * window
        for start, entropy in enumerate(window_entropies(run, window))
    )


def _mask_text(text: str, secrets: Sequence[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
