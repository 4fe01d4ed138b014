"""License detection using a positional inverted index of rare words, implemented with built-in Spark functions.

Template words are weighted by their inverse document frequency (IDF) in the corpus. Each template is indexed by an
anchor: the rarest word of its first key phrase, which every match must contain. At each occurrence of an anchor, the
template is aligned with the text, its key phrases are verified, and its other words are looked up near their
expected positions.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import let, sanitize_text, with_struct_fields
from tickloom.llm.license_templates import DEFAULT_TEMPLATES

# After ASCII lowercasing, a word is a run of lowercase letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEX_SCHEMA = """
    map<string, array<struct<
        template: int,
        label: string,
        lead: int,
        phrases: array<struct<words: array<string>, offsets: array<int>>>,
        postings: array<struct<word: string, offset: int, share: double>>
    >>>
"""


class _Template(NamedTuple):
    label: str
    words: list[str]
    key_phrases: list[range]


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    *,
    templates: Sequence[tuple[str, str]] = DEFAULT_TEMPLATES,
    slack: int = 3,
) -> DataFrame:
    """Find license notices in the full text of each document, ignoring punctuation and ASCII case.

    Adds or replaces these columns:

    - ``n_words``: the word count.
    - ``license_matches``: one struct per notice, in text order, with ``word`` (zero-based start position of the
      template), ``template`` (its index), ``label`` and ``score`` (matched fraction of its IDF weight). Overlapping
      and tied matches are all included.
    - ``licenses``: the sorted distinct labels.
    - ``score``: the highest match score, or 0 if there are no matches.

    Null and empty texts have no words and no matches. Duplicate rows get identical results. The rest of the corpus
    affects the scores, but not which notices are found.

    Args:
        templates: Pairs of label and template text, with key phrases in brackets.
        slack: Maximum distance, in words, between a part of a notice and its expected position.
    """
    if not templates:
        raise ValueError("At least one template is needed.")
    parsed = [_parse(label, template_text) for label, template_text in templates]
    lowercased = F.translate(sanitize_text(text), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    idf = _compute_idf(
        docs, words, sorted({word for template in parsed for word in template.words})
    )

    index: dict[str, list[dict]] = {}
    for template_id, template in enumerate(parsed):
        anchor, entry = _build_index_entry(template, idf, slack)
        index.setdefault(anchor, []).append({"template": template_id, **entry})
    return with_struct_fields(
        docs, let(words, lambda words_col: _match_templates(words_col, index, slack))
    )


def _parse(label: str, template_text: str) -> _Template:
    words, key_phrases = [], []
    for i, part in enumerate(
        re.split(r"[\[\]]", template_text.encode().lower().decode())
    ):
        start = len(words)
        words += re.findall(_WORD_PATTERN, part)
        if i % 2 and len(words) > start:
            key_phrases.append(range(start, len(words)))
    if not key_phrases:
        raise ValueError(
            f"The template {template_text!r} has no key phrase in brackets."
        )
    return _Template(label, words, key_phrases)


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the corpus-wide IDF of each template word, using an empty-string sentinel to count the documents."""
    terms = F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))
    counts = dict(
        docs.select(F.explode(F.array_append(terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _build_index_entry(
    template: _Template, idf: Mapping[str, float], slack: int
) -> tuple[str, dict]:
    """Return the anchor (the rarest word of the first key phrase) and an index entry with offsets relative to it."""
    words = template.words
    first_phrase = template.key_phrases[0]
    anchor_pos = max(first_phrase, key=lambda pos: idf[words[pos]])
    total = sum(idf[word] for word in words)
    postings = [
        {"word": word, "offset": i - anchor_pos, "share": idf[word] / total}
        for i, word in enumerate(words)
    ]

    def build_phrase_entry(phrase: range) -> dict:
        shifts = [0] if phrase is first_phrase else range(-slack, slack + 1)
        return {
            "words": words[phrase.start : phrase.stop],
            "offsets": [phrase.start - anchor_pos + s for s in shifts],
        }

    return words[anchor_pos], {
        "label": template.label,
        "lead": anchor_pos,
        "phrases": [build_phrase_entry(phrase) for phrase in template.key_phrases],
        "postings": postings,
    }


def _match_templates(
    words: Column, index: Mapping[str, list[dict]], slack: int
) -> Column:
    entries = F.from_json(F.lit(json.dumps(index)), _INDEX_SCHEMA)

    def occurs_at(phrase: Column, start: Column) -> Column:
        return F.when(
            start >= 0, F.slice(words, start + 1, F.size(phrase)) == phrase
        ).otherwise(False)

    def occurs_near(word: Column, pos: Column) -> Column:
        return F.exists(
            F.sequence(pos - slack, pos + slack),
            lambda i: F.get(words, i).eqNullSafe(word),
        )

    def find_matches_at(hit: Column) -> Column:
        def has_phrase(phrase: Column) -> Column:
            return F.exists(
                phrase["offsets"],
                lambda offset: occurs_at(phrase["words"], hit + offset),
            )

        def match(entry: Column) -> Column:
            missing = F.filter(
                entry["postings"],
                lambda term: ~occurs_near(term["word"], hit + term["offset"]),
            )
            score = F.aggregate(
                missing, F.lit(1.0), lambda acc, term: acc - term["share"]
            )
            start = F.greatest(hit - entry["lead"], F.lit(0)).cast("long")
            template_fields = (
                entry[name].alias(name) for name in ("template", "label")
            )
            return F.struct(start.alias("word"), *template_fields, score.alias("score"))

        return F.transform(
            F.filter(
                entries[words[hit]],
                lambda entry: F.forall(entry["phrases"], has_phrase),
            ),
            match,
        )

    def summarize_matches(matches: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            matches.alias("license_matches"),
            F.sort_array(F.array_distinct(matches["label"])).alias("licenses"),
            F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        )

    anchor_hits = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(list(index)), pos))
    )
    return let(
        F.sort_array(F.flatten(F.transform(anchor_hits, find_matches_at))),
        summarize_matches,
    )
