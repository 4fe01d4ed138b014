"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures, verified on full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Assign the remaining documents to the buckets of a :class:`~tickloom.llm.signatures.MultiIndex`.
3. Compare each document with the bucket leader it shares the most buckets with. This connects a cluster of near
   duplicates of any size in linear time.
4. Where a bucket still spans several components, compare them exhaustively so that no edge in the index is missed.

Both comparison stages run on tiles, first filtering by signature and then verifying the candidates on their texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickloom.llm.blocks import Fields, flatten_bytes, map_blocks
from tickloom.llm.columns import spare_name, sanitize_text
from tickloom.llm.meetings import (
    BOTH_SIDES,
    GUEST,
    HOST,
    TileMember,
    map_tiles,
    assign_to_tiles,
)
from tickloom.llm.signatures import (
    SIGNATURE_LENGTH,
    SYMBOL,
    MultiIndex,
    pairwise_distances,
    hash_shingles,
    signature,
)
from tickloom.operators.graphs import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.session import scoped_settings
from tickloom.sources.workspace import materialize, materialize_with_count

# A document's weight in a block is this base cost plus its number of shingles.
_BASE_WEIGHT = 1000
_KEYS_PER_BATCH = 100_000

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"

# Every step is materialized to shared storage, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_documents: int = 500,
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter
    text is a single shingle. Two documents are linked if the Jaccard similarity of their sets is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Shingles are compared by 64-bit hash. The signatures miss a pair exactly at the threshold with a probability of
    about 1 in 10^9.

    Texts are never truncated. Rows with a null text, no words or a null id are never linked and always kept. Rows that
    share an id are treated as one document with the union of their links. Other columns of ``docs`` are not read.

    Args:
        block_documents: Approximate number of short documents on each side of a tile that a task compares at once.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100."
        )
    matcher = _Matcher(
        shingle_words, min_percent, MultiIndex.for_similarity(min_percent / 100)
    )
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"),
        sanitize_text(text).cast("binary").alias("payload"),
    )

    with scoped_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches = materialize(
            map_blocks(texts, F.col("payload"), matcher.sketch, _SKETCH_SCHEMA).drop(
                "payload"
            )
        )
        eligible = sketches.filter("id is not null and n_shingles > 0")
        by_shingle_set = eligible.groupBy("digest", "signature", "n_shingles")
        unique_sets, set_count = materialize_with_count(
            by_shingle_set.agg(F.min("id").alias("id"), F.count("*").alias("rows"))
        )

        def find_edges(candidate_groups: DataFrame) -> DataFrame:
            tile_members = assign_to_tiles(
                candidate_groups, block_documents * _BASE_WEIGHT
            )
            with_signatures = tile_members.join(
                unique_sets.select("id", F.col("signature").alias("payload")), "id"
            )
            member_schema = "tile long, side int, id long, component long"
            candidates, candidate_count = materialize_with_count(
                map_tiles(with_signatures, matcher.close_seats, member_schema)
            )
            with_texts = lookup_join(
                texts, candidates, ["id"], lookup_rows=candidate_count, fine_keys=True
            )
            return map_tiles(
                with_texts, matcher.confirmed_links, "node long, root long"
            )

        members = _bucket_members(unique_sets, matcher.index)
        initial_roots = connected_components(
            find_edges(_leader_candidate_groups(members))
        )
        cross_edges = find_edges(
            _cross_component_candidate_groups(
                members, initial_roots, set_count, block_documents
            )
        )
        canonical = unique_sets.filter("rows > 1").select(
            "digest", F.col("id").alias("root")
        )
        duplicate_edges = lookup_join(
            eligible, canonical, ["digest"], lookup_rows=set_count, fine_keys=True
        ).select("id", "root")
        roots = connected_components(
            initial_roots.union(cross_edges).union(duplicate_edges)
        )

    component = F.coalesce("root", "id")
    return lookup_join(
        sketches, roots.toDF("id", "root"), ["id"], "left", fine_keys=True
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options: int
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns, deduplicated by id.

    Only rows with duplicate ids go through the deduplicating aggregation.
    """
    key_col, kept_col, row_col = map(spare_name, ("id", "stays", "row"))
    id_counts = (
        find_near_duplicates(docs, text, doc_id, **options)
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = (
        id_counts.filter("not kept or count > 1").drop("count").toDF(key_col, kept_col)
    )
    keyed = docs.select(
        F.col(doc_id).cast("long").alias(key_col), F.struct("*").alias(row_col)
    )
    with_flags = lookup_join(keyed, flagged_ids, [key_col], "left", fine_keys=True)
    deduplicated = (
        with_flags.filter(F.col(kept_col))
        .groupBy(key_col)
        .agg(F.min_by(row_col, F.xxhash64(F.col(row_col)[text])).alias(row_col))
    )
    return (
        with_flags.filter(F.isnull(kept_col))
        .select(f"{row_col}.*")
        .union(deduplicated.select(f"{row_col}.*"))
    )


def _bucket_members(unique_sets: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``key``, ``id`` and ``weight`` for the members of all buckets with more than one member.

    Only a bucket's first member in each batch is shuffled by the bucket key alone. The rest are already known to share
    the bucket and are salted by id, so a hot bucket never lands in a single task.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = index.keys(
                flatten_bytes(batch["signature"])[0]
                .view(SYMBOL)
                .reshape(-1, SIGNATURE_LENGTH)
            ).ravel()
            ids, weights = (
                np.repeat(batch[name].to_numpy(), SIGNATURE_LENGTH)
                for name in ("id", "weight")
            )
            _, first_indices, sizes = np.unique(
                keys, return_index=True, return_counts=True
            )
            partial_counts = np.zeros(len(keys), np.int64)
            partial_counts[first_indices] = sizes
            columns = {
                "key": keys,
                "id": ids,
                "weight": weights,
                "stands_for": partial_counts,
            }
            yield from pa.table(columns).to_batches(_KEYS_PER_BATCH)

    weighted = unique_sets.select(
        "id", "signature", (F.col("n_shingles") + _BASE_WEIGHT).alias("weight")
    )
    bucketed = weighted.mapInArrow(
        assign_buckets, "key long, id long, weight long, stands_for long"
    )
    salted = bucketed.withColumn("salt", F.expr("if(stands_for = 0, id, null)"))
    with_counts = salted.withColumn(
        "known", F.sum("stands_for").over(Window.partitionBy("key", "salt"))
    )
    return materialize(with_counts.filter("known != 1").select("key", "id", "weight"))


def _leader_candidate_groups(members: DataFrame) -> DataFrame:
    """Group each document with the leader (a bucket's smallest id) that it shares the most buckets with."""
    leaders, bucket_count = materialize_with_count(
        members.groupBy("key").agg(F.min("id").alias("leader"))
    )
    with_leaders = lookup_join(
        members, leaders, ["key"], lookup_rows=bucket_count, fine_keys=True
    )
    shared_counts = (
        with_leaders.filter("id != leader").groupBy("id", "weight", "leader").count()
    )
    best_leaders = shared_counts.groupBy("id", "weight").agg(
        F.expr("min_by(leader, struct(-count, leader)) as meeting")
    )
    sides_expr = (
        f"stack(2, {HOST}, meeting, 1L, {GUEST}, id, weight) as (side, id, weight)"
    )
    return (
        best_leaders.selectExpr("meeting", sides_expr)
        .distinct()
        .withColumn("component", F.col("id"))
    )


def _cross_component_candidate_groups(
    members: DataFrame, roots: DataFrame, set_count: int, block_documents: int
) -> DataFrame:
    """Build candidate groups covering every pair in a bucket that is not already in the same component.

    A bucket's largest component is the host side and the other members are guests. Each host component has one group
    for all its buckets, which avoids replicating a large cluster of near duplicates to every bucket. Guests are also
    compared with each other, either per bucket or, when the buckets overlap heavily, in a single group, whichever
    needs fewer tile assignments.
    """
    with_roots = lookup_join(
        members,
        roots.toDF("id", "root"),
        ["id"],
        "left",
        lookup_rows=set_count,
        fine_keys=True,
    )
    labelled = with_roots.select(
        "key", "id", "weight", F.coalesce("root", "id").alias("component")
    )
    bucket_stats = (
        labelled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.expr("count(*) as parts"),
            F.expr("sum(count) - max(count) as guests"),
            F.expr("min_by(component, struct(-count, component)) as host"),
        )
    )
    mixed_buckets, bucket_count = materialize_with_count(
        bucket_stats.filter("parts > 1")
    )
    unresolved = materialize(
        lookup_join(
            labelled, mixed_buckets, ["key"], lookup_rows=bucket_count, fine_keys=True
        )
    )

    guest_count = F.approx_count_distinct("id").cast("double")
    is_merge_cheaper = guest_count * (block_documents + guest_count) < F.sum(
        float(block_documents) + F.col("guests")
    )
    needs_self_join = "component != host and parts > 2"
    strategies = (
        unresolved.filter(needs_self_join)
        .groupBy("host")
        .agg(is_merge_cheaper.alias("at_once"))
    )
    assignments_expr = f"""stack(2,
        host, if(component = host, {HOST}, {GUEST}),
        if(at_once, xxhash64(host), key), if({needs_self_join}, {BOTH_SIDES}, null)) as (meeting, side)"""
    with_strategy = lookup_join(
        unresolved,
        strategies.filter("at_once"),
        ["host"],
        "left",
        lookup_rows=bucket_count,
        fine_keys=True,
    )
    return (
        with_strategy.selectExpr(assignments_expr, "id", "component", "weight")
        .filter("side is not null")
        .distinct()
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for sketching blocks of texts and comparing documents within tiles."""

    shingle_words: int
    min_percent: int
    index: MultiIndex

    def sketch(self, texts: pa.Array) -> Fields:
        shingle_sets = [
            hash_shingles(text, self.shingle_words) for text in texts.to_pylist()
        ]
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": [signature(shingles).tobytes() for shingles in shingle_sets],
        }

    def close_seats(self, members: list[TileMember]) -> Iterator[tuple]:
        """Yield the members whose signature payload is within the distance threshold of one in another component."""
        signatures = np.frombuffer(
            b"".join(member.payload for member in members), SYMBOL
        ).reshape(-1, SIGNATURE_LENGTH)
        hosts, guests, candidate_mask = self._close_pairs(members, signatures)
        for idx in {
            *hosts[candidate_mask.any(axis=1)],
            *guests[candidate_mask.any(axis=0)],
        }:
            yield members[idx][:-1]

    def confirmed_links(self, members: list[TileMember]) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges between components that connects all members with similar text payloads."""
        shingle_sets = [
            hash_shingles(member.payload, self.shingle_words) for member in members
        ]
        hosts, guests, candidate_mask = self._close_pairs(
            members, np.array([signature(shingles) for shingles in shingle_sets])
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        components = np.array([member.component for member in members])
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes[:-1]))
        in_host = np.zeros(len(encoded.dictionary), bool)

        for host, is_candidate in zip(hosts, candidate_mask):
            candidates = guests[is_candidate & (components[guests] != components[host])]
            if not len(candidates):
                continue
            in_host[shingle_sets[host]] = True
            hits = in_host.take(
                np.concatenate([shingle_sets[guest] for guest in candidates])
            )
            in_host[shingle_sets[host]] = False
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            for guest in candidates[
                100 * overlap
                >= self.min_percent * (sizes[host] + sizes[candidates] - overlap)
            ]:
                if components[guest] != components[host]:
                    components[components == components[guest]] = components[host]
                    yield members[guest].component, members[host].component

    def _close_pairs(
        self, members: list[TileMember], signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return host indices, guest indices and a mask of the cross-component pairs within the distance threshold."""
        sides, components = np.array(
            [(member.side, member.component) for member in members]
        ).T
        hosts = np.flatnonzero(sides & HOST)
        guests = np.flatnonzero(sides & GUEST)
        candidate_mask = components[hosts, None] != components[guests]
        if candidate_mask.any():
            candidate_mask &= (
                pairwise_distances(signatures[hosts], signatures[guests])
                <= self.index.max_distance
            )
        return hosts, guests, candidate_mask
