"""Near-duplicate document detection using an inverted index over MinHash signatures.

1. Compute a signature for each text, and deduplicate texts with identical shingle sets.
2. Index each set by its (coordinate, value) pairs and apply prefix filtering: two signatures that
   match on enough coordinates must share one of their rarest pairs, so only those lists are needed.
3. Group posting lists with the same leader document into a cell, and split large cells into tiles.
   In each tile, count collisions by merging a document's short lists and searching its long ones
   (Sarawagi and Kirpal, SIGMOD 2004). Verify pairs with enough matches on the full shingle sets.
4. Emit spanning stars from each tile instead of all pairs, and compute their connected components.

Each block of a large cell is first compared only with itself and the leader, which resolves a
near-duplicate group of any size in linear time. Only members that are still not connected to the
leader are then compared with all other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.batches import (
    split_batches_by_text_size,
    splitmix64_mix,
    sorted_distinct,
)
from orderloom.llm.tables import broadcast_if_small, store
from orderloom.llm.tiles import (
    TILE_KEY,
    required_block_count,
    replicate_to_tiles,
    load_fraction,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join

_SLICE_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 2048
_POSTING_LIST_BATCH_SIZE = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents by the Jaccard similarity of their word shingle sets.

    Documents match at a similarity of at least ``min_percent``. The false negative rate is at most
    ``miss_rate`` at that threshold, and far lower for more similar pairs. The block sizes limit
    memory use per task and do not affect the results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_documents: int = 1_000
    block_shingles: int = 200_000

    @property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that still satisfies ``miss_rate``."""
        p = self.min_percent / 100
        n = self.coordinates
        miss_probability = 0.0
        for matches in range(n):
            miss_probability += (
                math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            )
            if miss_probability > self.miss_rate:
                return max(matches, 1)
        return n


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
    size forms a single shingle. Null texts and texts without words never match. The component id is
    the minimum ``doc_id`` in the component, and that document is kept. Rows with a null id never
    match and are always kept. Duplicate rows each produce an output row. Other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one unmodified row per near-duplicate group, dropping exact copies of it as well."""
    assignments = _assign_duplicate_groups(docs, config).filter(
        col("doc_id").isNotNull()
    )
    keep_flags = assignments.groupBy("doc_id", "digest").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_keys = store(keep_flags.filter("NOT kept OR n > 1").drop("n"))
    num_keys, num_kept_keys = duplicate_keys.agg(count("*"), count_if("kept")).first()
    keyed = docs.select(struct("*").alias("row"), "doc_id", _hash_text())
    flagged = keyed.join(
        broadcast_if_small(duplicate_keys, num_keys), ["doc_id", "digest"], "left"
    )
    deduped = flagged.filter(col("kept").isNull())
    if num_kept_keys:
        deduped = deduped.unionByName(
            flagged.filter("kept").dropDuplicates(["doc_id", "digest"])
        )
    return deduped.select("row.*")


def _hash_text() -> Column:
    return xxhash64("text").alias("digest")


def _assign_duplicate_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), _hash_text(), col("text").cast("binary")
    )
    signatures = store(
        texts.mapInArrow(
            lambda batches: _compute_batch_signatures(batches, config),
            "doc_id long, digest long, n_shingles long, fingerprint binary, signature array<long>",
        )
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = min_by(
        struct("doc_id", "digest", "n_shingles", "signature"), "doc_id"
    )
    sets = (
        signatures.filter(is_matchable)
        .groupBy("fingerprint")
        .agg(representative.alias("first"))
    )
    # Materialize the ids immediately, because a retried task could assign different ones.
    set_id = monotonically_increasing_id().alias("set")
    sets = store(sets.select("fingerprint", "first.*", set_id))
    members = store(_build_cell_memberships(sets, config))
    roots = connected_components(
        _build_similarity_edges(
            members, _get_candidate_texts(members, sets, texts), config
        )
    )
    components = lookup_join(
        sets.withColumnRenamed("doc_id", "node"), roots, ["node"]
    ).select("fingerprint", coalesce("root", "node").alias("root"))
    component_id = when(is_matchable, col("root")).otherwise(col("doc_id"))
    return lookup_join(signatures, components, ["fingerprint"]).select(
        "doc_id",
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _build_cell_memberships(sets: DataFrame, config: MinHashConfig) -> DataFrame:
    """Assign shingle sets to cells so that any two with enough matches share a ``cell``."""
    postings = sets.select("set", posexplode("signature")).select(
        "set", xxhash64("pos", "col").alias("list")
    )
    lengths = (
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    # A separate join key gives the join its own shuffles, so Spark can split skewed partitions.
    lengths = lengths.select(bitwise_not("list").alias("inverse"), "length")
    shared_lists = (
        postings.join(lengths, bitwise_not("list") == col("inverse"))
        .groupBy("set")
        .agg(
            sort_array(collect_list(struct("length", "list"))).alias("lists"),
            F.sum("length").alias("centrality"),
        )
    )
    # The singleton lists filtered out above are the rarest, so they count toward the prefix length.
    prefix_length = greatest(size("lists") - config.min_matches + 1, lit(0))
    prefix = F.slice("lists.list", 1, prefix_length)
    prefixes = store(
        shared_lists.select("set", "centrality", explode(prefix).alias("list"))
    )
    leaders = prefixes.groupBy("list").agg(
        F.max(struct("centrality", "set"))["set"].alias("cell"),
        count("*").alias("members"),
    )
    members = lookup_join(prefixes, leaders.filter("members > 1"), ["list"], "inner")
    return lookup_join(
        members.select("cell", "set").distinct(),
        sets.select("set", "n_shingles"),
        ["set"],
    )


def _get_candidate_texts(
    members: DataFrame, sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each set in a cell, without shuffling other texts."""
    candidates = sets.select("set", "doc_id", "digest")
    candidates = store(candidates.join(members.select("set"), "set", "left_semi"))
    joined = texts.join(
        broadcast_if_small(candidates, candidates.count()), ["doc_id", "digest"]
    )
    return store(joined.select("set", "doc_id", "text").dropDuplicates(["set"]))


def _build_similarity_edges(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Build edges that yield the same connected components as the full set of verified pairs."""

    def join_tiles(tiles: DataFrame) -> DataFrame:
        return (
            lookup_join(tiles, texts, ["set"], "inner")
            .groupBy(*TILE_KEY)
            .applyInArrow(
                lambda tile: _join_tile(tile, config),
                "cell long, set long, n_shingles long, blocks long, "
                "doc_id long, root long, with_leader boolean",
            )
        )

    load = greatest(
        load_fraction(lit(1), config.block_documents),
        load_fraction(col("n_shingles"), config.block_shingles),
    )
    block_counts = members.groupBy("cell").agg(
        required_block_count(load).alias("blocks")
    )
    hashed_block = array(pmod(xxhash64("set"), col("blocks")))
    all_blocks = sequence(lit(0).cast("long"), col("blocks") - 1)
    block = explode(when(col("set") == col("cell"), all_blocks).otherwise(hashed_block))
    blocks = lookup_join(members, block_counts, ["cell"]).withColumn("block", block)
    self_join_columns = {
        "left": col("block"),
        "right": col("block"),
        "group": col("set"),
    }
    first_pass = store(join_tiles(blocks.withColumns(self_join_columns)))
    edges = first_pass.select("doc_id", "root")

    split_cells = first_pass.filter("blocks > 1")
    if split_cells.filter("NOT with_leader").isEmpty():
        return edges
    group = when(col("with_leader"), col("cell")).otherwise(col("set")).alias("group")
    pending = split_cells.select(
        "cell", "set", "n_shingles", "blocks", "with_leader", group
    ).distinct()
    second_pass = join_tiles(
        replicate_to_tiles(pending, "set", ~col("with_leader"), load)
    )
    return edges.unionByName(second_pass.select("doc_id", "root"))


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _hash_shingles(words: Sequence[bytes], shingle_size: int) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    for step in range(min(shingle_size, len(words)) - 1):
        hashes = splitmix64_mix(hashes[:-1] + np.uint64(step)) ^ hashes[1:]
    return sorted_distinct(hashes)


def _generate_hash_multipliers(config: MinHashConfig) -> np.ndarray:
    """Return one multiplier per coordinate. Each is odd, so it permutes the shingle hashes."""
    return splitmix64_mix(
        np.arange(1, config.coordinates + 1, dtype=np.uint64)
    ) | np.uint64(1)


def _compute_signature(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    signature = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = multipliers[:, None] * hashes[start : start + _SHINGLE_BATCH_SIZE]
        signature = np.minimum(signature, permuted.min(axis=1))
    return signature


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], config: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    multipliers = _generate_hash_multipliers(config)
    for batch in split_batches_by_text_size(batches, _SLICE_BYTES):
        shingle_counts = []
        fingerprints = []
        signatures = []
        for text in batch["text"].to_pylist():
            hashes = _hash_shingles(_words(text), config.shingle_words)
            shingle_counts.append(len(hashes))
            fingerprints.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            signatures.append(_compute_signature(hashes, multipliers).view(np.int64))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_shingles": shingle_counts,
                "fingerprint": fingerprints,
                "signature": signatures,
            }
        )


class _InvertedIndex:
    """Inverted index from signature (coordinate, value) pairs to the documents in a tile."""

    def __init__(self, signatures: np.ndarray, min_matches: int):
        self.size, num_coordinates = signatures.shape
        self.min_matches = min_matches
        keys = splitmix64_mix(signatures) + np.arange(num_coordinates, dtype=np.uint64)
        _, list_ids, self.lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self.lists = list_ids.reshape(signatures.shape)
        self.entries = np.sort(
            self.lists * self.size + np.arange(self.size)[:, None], axis=None
        )
        self.documents = self.entries % self.size
        self.starts = np.append(0, np.cumsum(self.lengths))

    def matching(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return ``eligible`` documents that share ``min_matches`` or more lists with ``probe``."""
        probe_lists = self.lists[probe][np.argsort(self.lengths[self.lists[probe]])]
        short_lists, long_lists = np.split(
            probe_lists, [len(probe_lists) - self.min_matches + 1]
        )
        postings = [
            self.documents[a:b]
            for a, b in zip(self.starts[short_lists], self.starts[short_lists + 1])
        ]
        collisions = np.bincount(np.concatenate(postings), minlength=self.size)
        candidates = np.flatnonzero(eligible & (collisions > 0))
        for offset in range(0, len(long_lists), _POSTING_LIST_BATCH_SIZE):
            candidates = candidates[
                collisions[candidates] + len(long_lists) - offset >= self.min_matches
            ]
            pending = candidates[collisions[candidates] < self.min_matches]
            search_keys = (
                long_lists[offset : offset + _POSTING_LIST_BATCH_SIZE, None] * self.size
                + pending
            )
            found_keys = self.entries.take(
                np.searchsorted(self.entries, search_keys), mode="clip"
            )
            collisions[pending] += (found_keys == search_keys).sum(axis=0)
        return candidates[collisions[candidates] >= self.min_matches]


def _join_tile(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Compare a tile's left and right blocks and merge the groups of matching documents."""
    texts = tile["text"].to_pylist()
    shingle_size = config.shingle_words
    columns = {
        name: tile[name].to_numpy() for name in tile.column_names if name != "text"
    }
    multipliers = _generate_hash_multipliers(config)
    signatures = [
        _compute_signature(_hash_shingles(_words(text), shingle_size), multipliers)
        for text in texts
    ]
    index = _InvertedIndex(np.stack(signatures), config.min_matches)
    sizes = columns["n_shingles"]
    groups = columns["group"].copy()
    shingle_ids: dict[tuple[bytes, ...], int] = {}

    @cache
    def encode_shingles(row: int) -> np.ndarray:
        words = _words(texts[row])
        shingles = set(
            zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
        )
        return np.array(
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        )

    def verify_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_set = encode_shingles(probe)
        candidate_sets = [encode_shingles(row) for row in candidates.tolist()]
        in_probe = np.zeros(len(shingle_ids), dtype=bool)
        in_probe[probe_set] = True
        lengths = np.array([len(candidate_set) for candidate_set in candidate_sets])
        overlap = np.add.reduceat(
            in_probe[np.concatenate(candidate_sets)], np.cumsum(lengths) - lengths
        )
        return candidates[
            100 * overlap >= config.min_percent * (len(probe_set) + lengths - overlap)
        ]

    is_leader = columns["set"] == columns["cell"]
    probes = np.flatnonzero(columns["block"] == columns["left"])
    is_pending = columns["block"] == columns["right"]
    for probe in sorted(probes.tolist(), key=lambda row: not is_leader[row]):
        is_pending[probe] = False
        min_sizes = np.minimum(sizes, sizes[probe])
        max_sizes = np.maximum(sizes, sizes[probe])
        eligible = is_pending & (groups != groups[probe])
        eligible &= 100 * min_sizes >= config.min_percent * max_sizes
        if eligible.any() and len(candidates := index.matching(probe, eligible)):
            groups[np.isin(groups, groups[verify_candidates(probe, candidates)])] = (
                groups[probe]
            )

    id_order = np.argsort(columns["doc_id"])
    group_ids, first_indices = np.unique(groups[id_order], return_index=True)
    roots = columns["doc_id"][id_order[first_indices]][
        np.searchsorted(group_ids, groups)
    ]
    passthrough = {
        name: tile[name] for name in ("cell", "set", "n_shingles", "blocks", "doc_id")
    }
    return pa.table(
        {
            **passthrough,
            "root": roots,
            "with_leader": np.isin(groups, groups[is_leader]),
        }
    )
