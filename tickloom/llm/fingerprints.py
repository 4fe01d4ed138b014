"""Order MinHash fingerprints built with native Spark functions. Similarity decreases as edit distance grows.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). K-mers are numbered by occurrence
so that repeats count separately. Each fingerprint slot selects the smallest few k-mers under its own permutation,
sorts them by text position, and hashes the tuple. Unlike plain MinHash, this is sensitive to reordered passages.

The permutations are rotations of a single hash ring, so each is uniformly random but they all share one sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrays import count_below
from tickloom.llm.columns import let, sanitize_text, with_struct_fields

# A symbol is up to eight characters of a word plus trailing whitespace, or else a single character (e.g. in scripts
# written without spaces). Every character belongs to a symbol.
WORD_PIECE_PATTERN = r"(?s)[^\s\u0e00-\u0eff\u2e80-\u9fff]{1,8}+\s*+|."
CHARACTER_PATTERN = r"(?s)."

SLOT_DIGITS = 8

# Each k-mer is packed into a non-negative integer: hash in the high bits, position in the low bits.
_POSITION_BITS, _HASH_BITS = 28, 35
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MASK = ((1 << _HASH_BITS) - 1) << _POSITION_BITS


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    *,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    symbol_pattern: str = WORD_PIECE_PATTERN,
) -> DataFrame:
    """Add or replace the ``output`` column with a fingerprint of the full text, using eight hex digits per slot.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same value. Null is treated
    as an empty string. A text with fewer than ``k`` symbols forms one k-mer, and a text with fewer than ``tuple_size``
    k-mers uses all of them in every slot. Hash ties are broken by earliest position. Requires no shuffle.

    Args:
        k: Number of symbols per k-mer.
        tuple_size: Number of k-mers per slot. A value of 1 ignores order, as in weighted MinHash.
        symbol_pattern: Regex matching one symbol. For short strings, use :data:`CHARACTER_PATTERN` with a larger ``k``.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be at least 1.")
    symbols = F.regexp_extract_all(sanitize_text(text), F.lit(symbol_pattern), 0)
    kmers = F.sort_array(let(symbols, lambda bound: _kmers(bound, k)))
    hash_ring = F.sort_array(let(kmers, _rehash_repeated_kmers))
    fingerprint = let(hash_ring, lambda bound: _signature(bound, tuple_size, slots))
    return with_struct_fields(docs, F.struct(fingerprint.alias(output)))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints as the fraction of matching slots (0 to 1); null if either is null."""
    left, right = (
        F.regexp_extract_all(column, F.lit(f".{{{SLOT_DIGITS}}}"), 0)
        for column in (left, right)
    )
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return let(
        matches,
        lambda slots: F.try_divide(
            F.array_size(F.array_remove(slots, False)), F.array_size(slots)
        ),
    )


def _kmers(symbols: Column, k: int) -> Column:
    def encode_kmer(position: Column) -> Column:
        return (
            F.xxhash64(
                *(F.get(symbols, position + offset) for offset in range(k))
            ).bitwiseAND(_HASH_MASK)
            + position
        )

    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(symbols) - k, F.lit(0))), encode_kmer
    )


def _rehash_repeated_kmers(ascending: Column) -> Column:
    """Rehash each repeat after the first with its occurrence number. Equal k-mers are adjacent and in text order."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        hashed = kmer.bitwiseAND(_HASH_MASK)
        rehashed = F.xxhash64(
            hashed, index - count_below(ascending, hashed)
        ).bitwiseAND(_HASH_MASK)
        return F.when(
            F.get(ascending, index - 1) >= hashed,
            rehashed + kmer.bitwiseAND(_POSITION_MASK),
        ).otherwise(kmer)

    return F.transform(ascending, rehash_if_repeated)


def _signature(hash_ring: Column, tuple_size: int, slots: int) -> Column:
    def hash_tuple(start: Column) -> Column:
        min_kmers = F.array(
            *(
                hash_ring[(start + offset) % F.size(hash_ring)]
                for offset in range(tuple_size)
            )
        )
        in_text_order = F.sort_array(F.transform(min_kmers, _position_sort_key))
        return F.xxhash64(
            F.transform(in_text_order, lambda kmer: F.shiftleft(kmer, 64 - _HASH_BITS))
        )

    def compute_slot(origin: Column) -> Column:
        digits = F.hex(
            let(count_below(hash_ring, origin), hash_tuple).bitwiseOR(
                1 << 4 * SLOT_DIGITS
            )
        )
        return F.substring(digits, -SLOT_DIGITS, SLOT_DIGITS)

    origins = F.array(
        *(
            F.lit((slot_index << 63) // slots & _HASH_MASK).cast("long")
            for slot_index in range(slots)
        )
    )
    return F.lower(F.array_join(F.transform(origins, compute_slot), ""))


def _position_sort_key(kmer: Column) -> Column:
    return F.shiftleft(kmer.bitwiseAND(_POSITION_MASK), _HASH_BITS) + F.shiftright(
        kmer, _POSITION_BITS
    )
