"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with token combinations.

Shingles are ordered from rare to frequent. Two similar sets must share shingles near the start of that order, so
only a prefix of each set is indexed: rare shingles individually, and frequent ones in combinations of two or three,
which are far more selective. The prefix is extended until no match can be missed (Wang et al., "Local Similarity
Search for Unstructured Text"). Documents that share a signature are candidates, and are verified by counting their
common shingles in a tile: one build-side block (`host`) together with a batch of probe sets.

When only connected components are needed, large clusters of near duplicates are first connected along a spanning tree
of their blocks. The join then skips pairs known to be connected, since they cannot change any component.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from airtally.llm.arrays import (
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from airtally.llm.columns import named, to_valid_utf8
from airtally.llm.links import (
    TILE_SUMMARY_SCHEMA,
    connected_components,
    group_exact_duplicates,
    assign_components,
    summarize_tile,
)
from airtally.llm.shuffles import split_groups, workspace
from airtally.llm.tasks import add_columns
from airtally.llm.words import WHITESPACE, split_words
from airtally.operators.lookup import is_broadcastable, lookup
from airtally.storage.scratch import Materializer, materialize

# A shingle's level is log2 of the number of sets containing it; levels below `_PAIR_SIGNATURE_THRESHOLD` count as 0.
_PAIR_SIGNATURE_THRESHOLD = 4
_TRIPLE_SIGNATURE_THRESHOLD = 12
_COMBINATION_SALTS = 8
_MIN_WEIGHT = 256
_BLOCK_SHINGLES = 2**17
_TREE_FAN_OUT = 32
_PRODUCT_COLUMNS = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_63_BITS = 2**63 - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard index of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return -(-size * self.percent // 100)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = _BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (smallest reachable id) and `n_links` (direct matches).

    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit hashes. A text
    shorter than a shingle yields one shingle; a null or blank text has none and matches nothing. Texts are never
    truncated, and the threshold is inclusive. Every row is a document, so duplicate rows match each other. A row with
    a null id matches like any other, but its id is ignored when choosing `component_id`. Other columns are ignored,
    and empty input gives an empty result.

    Each task compares two blocks of about `block_shingles` shingles. Exact duplicates are only counted, not compared.
    Counting the links in a cluster of distinct near duplicates is quadratic in its size, in both total time and tasks.
    With `count_links=False`, such a cluster is connected in one pass and then compared only with sets outside it.
    The components are the same, and `linked` (whether the row has a match) replaces `n_links`.
    """
    texts = docs.select(
        named(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    with workspace(docs.sparkSession, "jaccard") as checkpoint:
        profiles = checkpoint(_profile_documents(texts, similarity))
        exact_groups = checkpoint(group_exact_duplicates(profiles, "size"))
        sets = checkpoint(
            _build_shingle_sets(
                texts,
                checkpoint(_prune_isolated_sets(exact_groups, profiles, similarity)),
                similarity,
                checkpoint,
            )
        )
        indexed_sets = checkpoint(_add_signatures(sets, similarity, checkpoint))
        partitioner = _BlockPartitioner(similarity, block_shingles, checkpoint)
        summaries = (
            partitioner.all_links(indexed_sets)
            if count_links
            else partitioner.connecting_links(indexed_sets)
        )
        labelled = assign_components(
            profiles.drop("witnesses"), exact_groups, summaries, checkpoint
        )
        links_name, links_expr = (
            ("n_links", col("n_links"))
            if count_links
            else ("linked", col("n_links") > 0)
        )
        result = materialize(
            labelled.select("id", "size", "component_id", links_expr.alias(links_name))
        )
    return result.toDF(id_column, "n_shingles", "component_id", links_name)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Ties between equal ids are broken by a hash of the text, null ids sort last, and rows with the same id and text
    are deduplicated. Texts without words match nothing and are always kept.
    """
    doc_key = struct(
        named(id_column).isNull().alias("unnamed"),
        named(id_column).alias("id"),
        xxhash64(to_valid_utf8(text_column)).alias("digest"),
    )
    rows = docs.select(
        doc_key.alias("key"), struct(*map(named, docs.columns)).alias("row")
    )
    texts = docs.select(doc_key.alias("key"), to_valid_utf8(text_column).alias("text"))
    matches_by_key = (
        jaccard_join(texts, similarity, "key", count_links=False)
        .filter("linked")
        .groupBy("key")
    )
    key_stats = matches_by_key.agg(
        bool_or(col("key") == col("component_id")).alias("first"),
        count("*").alias("rows"),
    )
    duplicate_keys = materialize(
        key_stats.filter(~col("first") | (col("rows") > 1)).drop("rows")
    )
    flagged = lookup(
        rows.withColumn("spread", spark_partition_id()),
        duplicate_keys,
        ["key"],
        "spread",
    )
    deduplicated = flagged.filter(col("first").isNull())
    if not duplicate_keys.filter("first").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("first").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


@dataclass(frozen=True)
class _BlockPartitioner:
    """Partitions indexed sets into blocks of about `capacity` shingles and compares the blocks in tiles."""

    similarity: SimilarityConfig
    capacity: int
    keep: Materializer

    def all_links(self, indexed_sets: DataFrame) -> DataFrame:
        """Return tile summaries that count every link exactly once."""
        placed = self._place(indexed_sets)
        return self._compare(placed, _find_candidate_blocks(placed, self.similarity))

    def connecting_links(self, indexed_sets: DataFrame) -> DataFrame:
        """Return tile summaries for a subset of links that preserves the connected components."""
        placed = self._place(indexed_sets)
        large_clusters = placed.filter(col("parts") > 1)
        if large_clusters.isEmpty():
            return self._compare(
                placed, _find_candidate_blocks(placed, self.similarity)
            )
        tree_summaries = self._compare(
            large_clusters, _build_spanning_tree_pairs(large_clusters, self.similarity)
        )
        roots = connected_components(tree_summaries.select("node", "root"), self.keep)
        with_roots = large_clusters.join(roots, "node", "left").select(
            "node", "weight", coalesce("root", "node").alias("root")
        )
        # Components smaller than a block stay in their clusters, to avoid comparing many tiny blocks pairwise.
        large_components = self.keep(
            self._split(with_roots, "root")
            .filter(col("parts") > 1)
            .select("node", "root")
        )
        regrouped = indexed_sets.join(large_components, "node", "left").withColumn(
            "cluster", coalesce("root", "cluster")
        )
        placed = self._place(self.keep(regrouped), connected=col("root").isNotNull())
        return tree_summaries.union(
            self._compare(placed, _find_candidate_blocks(placed, self.similarity))
        )

    def _place(
        self, indexed_sets: DataFrame, connected: Column | bool = False
    ) -> DataFrame:
        """Assign each set to a `block`. `connected` marks clusters whose sets are known to be in one component."""
        # Blocks of large clusters sort last and become the build side, which is replicated less than the probe side.
        block = struct(lit(connected).alias("connected"), "parts", "cluster", "part")
        return self._split(indexed_sets, "cluster").withColumn("block", block)

    def _compare(self, placed: DataFrame, visits: DataFrame) -> DataFrame:
        similarity = self.similarity
        tiles = _tiles(
            placed, self.keep(self._split(self.keep(visits), "host"))
        ).groupBy("host", "part")
        return self.keep(
            tiles.applyInArrow(
                lambda tile: _verify_candidates(tile, similarity), TILE_SUMMARY_SCHEMA
            )
        )

    def _split(self, df: DataFrame, key: str) -> DataFrame:
        return split_groups(df, [key], col("weight"), self.capacity, "node", self.keep)


def _profile_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's set size, fingerprint and `witnesses`: a sample of shingles up to a hash cutoff."""
    # Sample somewhat more than the fraction of a set that may be missing from a match.
    sample_fraction = min(1.0, (100 - similarity.percent) / 100 * 1.3 + 0.02)
    max_sample_hash = min(int(sample_fraction * 2**64) - 2**63, _LOW_63_BITS)

    def profile_batch(batch: pa.Array) -> tuple:
        offsets, shingles = _hash_shingles(batch, similarity.shingle_words)
        sample_indices = np.flatnonzero(shingles <= max_sample_hash)
        samples = build_list_array(
            np.searchsorted(sample_indices, offsets), shingles[sample_indices]
        )
        return np.diff(offsets), _compute_fingerprints(offsets, shingles), samples

    profiles = add_columns(
        texts,
        profile_batch,
        [col("text")],
        "size long, fingerprint binary, witnesses array<long>",
    )
    return profiles.drop("text").withColumn("row", monotonically_increasing_id())


def _prune_isolated_sets(
    exact_groups: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter out sets that cannot have a match because too many of their shingles occur in no other set.

    Sampling depends only on a shingle's hash, so a shingle sampled from just one set is unique to that set.
    This prunes most documents in a corpus at a fraction of the cost of counting all shingles.
    """
    unique_counts = (
        profiles.select("row", xxhash64("fingerprint").alias("mark"), "witnesses")
        .select("row", "mark", explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("row").alias("node"),
            (F.min("mark") == F.max("mark")).alias("in_one_set"),
        )
        .filter("in_one_set")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    with_counts = exact_groups.join(unique_counts, "node", "left")
    return with_counts.filter(
        100 * max_overlap >= similarity.percent * col("size")
    ).select(*exact_groups.columns)


def _build_shingle_sets(
    texts: DataFrame,
    exact_groups: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Build the full sorted shingle set of each exact-duplicate group from the text of its first member."""

    def shingle_batch(batch: pa.Array) -> tuple:
        offsets, shingles = _hash_shingles(batch, similarity.shingle_words)
        return _compute_fingerprints(offsets, shingles), build_list_array(
            offsets, shingles
        )

    id_hash = xxhash64("id").alias("id_hash")
    selected_ids = checkpoint(
        exact_groups.select(id_hash, lit(True).alias("wanted")).distinct()
    )
    salted_texts = texts.select(id_hash, "text", spark_partition_id().alias("spread"))
    selected_texts = (
        lookup(salted_texts, selected_ids, ["id_hash"], "spread")
        .filter("wanted")
        .select("text")
    )
    sets = add_columns(
        selected_texts,
        shingle_batch,
        [col("text")],
        "fingerprint binary, shingles array<long>",
    ).drop("text")
    return (
        sets.dropDuplicates(["fingerprint"])
        .join(exact_groups, "fingerprint")
        .select("node", "copies", "shingles")
    )


def _add_signatures(
    sets: DataFrame, similarity: SimilarityConfig, checkpoint: Materializer
) -> DataFrame:
    """Add each set's prefix signatures and a `cluster` key that its near duplicates are likely to share."""
    shingles = sets.select("node", posexplode("shingles").alias("place", "shingle"))
    counts = (
        shingles.groupBy("shingle")
        .count()
        .filter(col("count") >= 2**_PAIR_SIGNATURE_THRESHOLD)
    )
    frequent_shingles = checkpoint(
        counts.select("shingle", log2("count").cast("int").alias("level"))
    )
    levels = (
        lookup(shingles, frequent_shingles, ["shingle"], "node")
        .filter(col("level").isNotNull())
        .groupBy("node")
        .agg(collect_list(struct("place", "level")).alias("frequent"))
    )
    indexed_sets = add_columns(
        sets.join(levels, "node", "left"),
        partial(_compute_batch_signatures, similarity),
        [col("shingles"), col("frequent.place"), col("frequent.level")],
        "cluster long, signatures array<long>",
    )
    size = F.size("shingles").cast("long")
    weight = greatest(size, lit(_MIN_WEIGHT))
    return indexed_sets.select(
        *sets.columns,
        "cluster",
        "signatures",
        size.alias("size"),
        weight.alias("weight")
    )


def _find_candidate_blocks(
    placed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the later `host` blocks that share a signature with each set. A null `node` marks a block self-comparison.

    The inverted index has one row per signature and block, so a dense group's candidate pairs are never enumerated.
    """
    inverted_index = (
        placed.select("block", "node", "size", explode("signatures").alias("signature"))
        .groupBy("signature", "block")
        .agg(
            collect_list("node").alias("nodes"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
    )
    # Salt only the combination signatures (negative values), since only they can be hot keys.
    num_salts = when(col("signature") < 0, _COMBINATION_SALTS).otherwise(1)
    probe_side = inverted_index.withColumn("salt", pmod(F.hash("block"), num_salts))
    build_side = inverted_index.select(
        "signature",
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        col("block").alias("host"),
        col("least").alias("host_least"),
        col("most").alias("host_most"),
    )
    is_ordered_pair = (col("block") < col("host")) | (
        (col("block") == col("host")) & (F.size("nodes") > 1)
    )
    large_enough = 100 * col("most") >= similarity.percent * col("host_least")
    small_enough = 100 * col("host_most") >= similarity.percent * col("least")
    block_pairs = (
        _join_on_signature(probe_side, build_side)
        .filter(is_ordered_pair & large_enough & small_enough)
        .groupBy("block", "host")
        .agg(
            collect_set(when(col("block") < col("host"), col("nodes"))).alias("nodes"),
            greatest(F.max("most"), lit(_MIN_WEIGHT)).alias("weight"),
        )
    )
    return block_pairs.select(
        "host", explode_outer(array_distinct(flatten("nodes"))).alias("node"), "weight"
    )


def _join_on_signature(probe_side: DataFrame, build_side: DataFrame) -> DataFrame:
    """Join index rows on signature without generating block pairs within the same connected cluster."""
    join_keys = ["signature", "salt"]
    # Connected blocks sort last, so they only need to probe blocks of other connected clusters.
    connected_build_side = build_side.filter("host.connected").withColumn(
        "family", col("host.cluster")
    )
    cross_cluster_pairs = (
        probe_side.filter("block.connected")
        .join(connected_build_side.select(*join_keys, "family").distinct(), join_keys)
        .filter(col("family") != col("block.cluster"))
        .join(connected_build_side, [*join_keys, "family"])
    )
    return (
        probe_side.filter(~col("block.connected"))
        .join(build_side, join_keys)
        .unionByName(cross_cluster_pairs.drop("family"))
    )


def _build_spanning_tree_pairs(
    large_clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each block with its parent in its cluster's spanning tree, and find candidates among the root blocks."""
    parent = col("block").withField("part", floor(col("part") / _TREE_FAN_OUT))
    parent_pairs = large_clusters.filter(col("part") > 0).select(
        parent.alias("host"), "node", "weight"
    )
    return parent_pairs.unionByName(
        _find_candidate_blocks(large_clusters.filter(col("part") == 0), similarity)
    )


def _tiles(placed: DataFrame, visits: DataFrame) -> DataFrame:
    """Gather the probe and build sets of each (`host`, `part`) tile, flagged by `visits` and `at_home` respectively."""
    sets = placed.select("block", "node", "copies", "shingles")
    maybe_broadcast = broadcast if is_broadcastable(visits) else lambda df: df
    tile_keys = visits.groupBy("host", "part").agg(
        bool_or(col("node").isNull()).alias("visits")
    )
    build_side = sets.join(maybe_broadcast(tile_keys), col("block") == col("host"))
    probe_side = sets.join(
        maybe_broadcast(
            visits.select("host", "part", "node", lit(True).alias("visits"))
        ),
        "node",
    )
    return (
        probe_side.unionByName(build_side)
        .withColumn("at_home", col("block") == col("host"))
        .drop("block")
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of each text's sorted, distinct shingle hashes."""
    words = split_words(texts, WHITESPACE)
    counts = words.counts
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for step in range(width):
        rolling_hashes += word_hashes[step : step + len(rolling_hashes)]
        rolling_hashes *= _HASH_MULTIPLIER
    sizes = np.maximum(counts + padding - width + 1, 0)
    starts = lengths_to_offsets(counts + padding)[:-1]
    signed_hashes = rolling_hashes.view(np.int64)
    shingles = np.concatenate(
        [
            np.sort(signed_hashes[start : start + size])
            for start, size in zip(starts, sizes)
        ]
    )
    run_starts = find_run_boundaries(shingles, np.repeat(np.arange(len(sizes)), sizes))[
        :-1
    ]
    return np.searchsorted(run_starts, lengths_to_offsets(sizes)), shingles[run_starts]


def _compute_fingerprints(
    offsets: np.ndarray, shingles: np.ndarray
) -> list[bytes | None]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]


def _compute_batch_signatures(
    similarity: SimilarityConfig, sets: pa.Array, places: pa.Array, levels: pa.Array
) -> tuple:
    offsets, shingles = unpack_list_array(sets)
    frequent_offsets, frequent_positions = unpack_list_array(places)
    shingle_levels = np.zeros(len(shingles), np.int8)
    shingle_levels[
        np.repeat(offsets[:-1], np.diff(frequent_offsets)) + frequent_positions
    ] = unpack_list_array(levels)[1]
    clusters, signatures = [], []
    for start, end in pairwise(offsets.tolist()):
        order = start + np.argsort(shingle_levels[start:end], kind="stable")
        min_overlap = similarity.least_overlap(end - start)
        clusters.append(shingles[order[-min_overlap:]].max())
        # Both sets in a pair must use the grouping of the smaller one, whose size is at least `min_overlap`.
        scales = range(
            similarity.least_overlap(min_overlap).bit_length(),
            min_overlap.bit_length() + 1,
        )
        compute_signatures = partial(
            _compute_prefix_signatures,
            shingles[order],
            shingle_levels[order],
            end - start - min_overlap,
        )
        signatures.append(
            list(
                {
                    signature
                    for scale in scales
                    for signature in compute_signatures(2**scale // 16)
                }
            )
        )
    return clusters, signatures


def _compute_prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, misses: int, groups: int
) -> list[int]:
    """Return the signatures of the shortest prefix that retains a signature after removing any `misses` shingles.

    Frequent shingles are combined only within one of `groups` hash buckets, which keeps the number of combinations
    proportional to the set size. A bucket of n shingles combined k at a time loses its last signature once n - k + 1
    of them are removed. If `groups` is 0, as for very small sets, shingles are only indexed individually.
    """
    num_singles = min(
        misses + 1,
        (
            int(np.searchsorted(levels, _PAIR_SIGNATURE_THRESHOLD))
            if groups
            else len(shingles)
        ),
    )
    signatures = (shingles[:num_singles] & _LOW_63_BITS).tolist()
    coverage = num_singles
    buckets: dict[tuple[int, int], list[int]] = {}
    for shingle, level in zip(map(int, shingles[num_singles:]), levels[num_singles:]):
        if coverage > misses:
            break
        num_others = 1 if level < _TRIPLE_SIGNATURE_THRESHOLD else 2
        bucket = buckets.setdefault((num_others, (shingle >> 8) % groups), [])
        signatures += [
            ~(sum(others, shingle) & _LOW_63_BITS)
            for others in combinations(bucket, num_others)
        ]
        coverage += len(bucket) >= num_others
        bucket.append(shingle)
    return signatures


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    offsets, shingles = unpack_list_array(tile["shingles"])
    sizes = np.diff(offsets)
    is_build_row = tile["at_home"].to_numpy()
    probe_rows = np.flatnonzero(tile["visits"].to_numpy())
    build_rows = np.flatnonzero(is_build_row)
    overlaps = _count_common_shingles(sizes, shingles, probe_rows, build_rows)
    is_match = 100 * overlaps >= similarity.percent * (
        sizes[probe_rows, None] + sizes[build_rows] - overlaps
    )
    # Comparing a block with itself yields each pair twice, so keep only one ordering.
    is_match &= ~is_build_row[probe_rows, None] | (probe_rows[:, None] < build_rows)
    left, right = np.nonzero(is_match)
    return summarize_tile(tile, probe_rows[left], build_rows[right])


def _count_common_shingles(
    sizes: np.ndarray,
    shingles: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
) -> np.ndarray:
    """Compute the intersection size of every probe/build pair as a chunked product of incidence matrices."""
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    bounds = find_run_boundaries(shingles[order])
    overlaps = np.zeros((len(probe_rows), len(build_rows)), np.int64)
    for start in range(0, len(bounds) - 1, _PRODUCT_COLUMNS):
        chunk_bounds = bounds[start : start + _PRODUCT_COLUMNS + 1]
        incidence = np.zeros((len(sizes), len(chunk_bounds) - 1), np.float32)
        incidence[
            rows[chunk_bounds[0] : chunk_bounds[-1]],
            np.repeat(np.arange(len(chunk_bounds) - 1), np.diff(chunk_bounds)),
        ] = 1
        overlaps += (incidence[probe_rows] @ incidence[build_rows].T).astype(np.int64)
    return overlaps
