"""An interpolated modified Kneser-Ney trigram model with counts sharded across the cluster.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling". Words, contexts
and n-grams are identified by 64-bit hashes, and the vocabulary grows with the training text. Hashes do not compress, so
those of common words are remapped one-to-one to small integers.

A table is a matrix with one column per n-gram, holding its word ids and, in the last row, its count. Tables are
shuffled as packets: rows that hold one batch's serialized entries for one shard. A shard has all the counts its
contexts need, including unigrams, so scoring is a single join of the documents' packets with the model's.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.llm.arrays import lengths_to_offsets, find_run_boundaries
from airtally.llm.tasks import prepare_workers, iter_slices
from airtally.llm.words import WHITESPACE, split_words
from airtally.storage.scratch import Materializer, scratch_tables

WORD_ID_SPACE = 2**64
# Marks the start of a text when used in a context, and the end of a text when predicted.
BOUNDARY_ID = 0

_NUM_BUCKETS = 2**14
# A word's slot is given by the low bits of its id, which `compact_word_ids` preserves.
_NUM_SLOTS = 2**16
_PACKET_ENTRIES = 2**12
_UNPACKED_ENTRIES = 2**18
_MIN_SHARD_WORDS = 2**15
_SHARDS_PER_CORE = 6
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Log probabilities are summed as fixed-point integers so that a document's total does not depend on shard order.
_UNITS_PER_NAT = 2**24
_LONG_LIST_TYPE = pa.list_(pa.int64())
# Instead of a table, a packet may hold a histogram (`tally`): how many n-grams have counts of 1, 2, 3, 4 and 5+.
_PACKET_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.int64(),
        "entries": pa.int64(),
        "table": pa.binary(),
        "tally": _LONG_LIST_TYPE,
    }
)
_SLOT_LOAD_SCHEMA = pa.schema(
    {"slot": pa.int64(), "words": pa.int64(), "leader": pa.int64(), "count": pa.int64()}
)
_LOG_PROB_SCHEMA = pa.schema(
    {"doc": pa.int64(), "log_units": pa.int64(), "tokens": pa.int64()}
)
# A shard's packets arrive in this order. A bigram entry is a suffix entry with the unigram count of its last word
# inserted before its own count. Queries are trigrams prefixed with their document id.
_TableKind = IntEnum("_Kind", "UNIGRAMS SUFFIXES BIGRAMS TRIGRAMS QUERIES")
_ROWS_BY_KIND = {
    _TableKind.UNIGRAMS: 2,
    _TableKind.SUFFIXES: 3,
    _TableKind.BIGRAMS: 4,
    _TableKind.TRIGRAMS: 4,
    _TableKind.QUERIES: 5,
}

Batches = Iterable[pa.RecordBatch]
Tables = Iterable[tuple[_TableKind, np.ndarray]]


@dataclass(frozen=True)
class ShardLayout:
    """Range-partitions word hash buckets across shards, weighted by frequency.

    A frequent word spans several shards, and its n-grams are partitioned among them by a neighbouring word.
    """

    shards: int
    borders: np.ndarray

    def shard_of(self, words: np.ndarray, neighbours: np.ndarray | int) -> np.ndarray:
        buckets = words & _NUM_BUCKETS - 1
        positions = self.borders[buckets] + np.diff(self.borders)[buckets] * (
            (neighbours & _NUM_SLOTS - 1) / _NUM_SLOTS
        )
        return np.minimum(positions.astype(np.int64), self.shards - 1)

    def trigram_shards(self, trigrams: np.ndarray) -> np.ndarray:
        return self.shard_of(trigrams[1], trigrams[0])

    def copies(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replicate each entry to all shards of its first word, returning the target shards and replicated entries."""
        first_shard, last_shard = (
            self.shard_of(table[0], neighbour) for neighbour in (0, WORD_ID_SPACE - 1)
        )
        num_replicas = last_shard - first_shard + 1
        target_shards = np.repeat(
            first_shard - lengths_to_offsets(num_replicas)[:-1], num_replicas
        ) + np.arange(num_replicas.sum())
        return target_shards, np.repeat(table, num_replicas, axis=1)


@dataclass(frozen=True)
class TrigramModel:
    """Materialized count packets for all three n-gram orders, plus the fixed-size metadata that every task needs."""

    packets: DataFrame
    layout: ShardLayout
    common_words: np.ndarray
    tallies: dict[_TableKind, np.ndarray]


class NgramOrder:
    """Discounted counts for one n-gram order, built from one column of word ids per distinct n-gram."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ) -> None:
        discount_indices = np.minimum(counts, 3) - 1
        context_ids, contexts = pd.factorize(_hash_ngrams(ngrams[:-1]))
        totals = np.bincount(context_ids, counts)
        discount_mass = sum(
            discount * np.bincount(context_ids, discount_indices == i)
            for i, discount in enumerate(discounts)
        )
        self._direct = _build_lookup(
            _hash_ngrams(ngrams),
            (counts - discounts[discount_indices]) / totals[context_ids],
            0.0,
        )
        self._left_over = _build_lookup(contexts, discount_mass / totals, 1.0)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the interpolated n-gram probabilities, given those of the next lower order."""
        return (
            self._direct(_hash_ngrams(ngrams))
            + self._left_over(_hash_ngrams(ngrams[:-1])) * lower_order_probs
        )


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's offset and word ids plus an end marker, splitting on whitespace and lowercasing A to Z."""
    words = split_words(texts, WHITESPACE)
    return lengths_to_offsets(words.counts + 1), np.insert(
        words.hashes().view(np.int64), words.offsets[1:], BOUNDARY_ID
    )


def compact_word_ids(ids: np.ndarray, common_words: np.ndarray) -> np.ndarray:
    """Remap ids one-to-one so that each common word (at most one per slot) gets its slot number as its id."""
    slots = common_words & _NUM_SLOTS - 1
    high_bits = np.zeros(_NUM_SLOTS, np.int64)
    high_bits[slots] = common_words ^ slots
    high_bits[BOUNDARY_ID] = 0
    return ids ^ high_bits[ids & _NUM_SLOTS - 1]


def estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if histogram[:4].all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * histogram[0]
            / (histogram[0] + 2 * histogram[1])
            * histogram[1:4]
            / histogram[:3]
        )
        if (discounts > 0).all():
            return discounts
    return np.array(_FALLBACK_DISCOUNTS)


def train(
    texts: DataFrame, checkpoint: Materializer, shard_words: int = 2**20
) -> TrigramModel:
    """Count all n-grams in the `text` column, in shards of up to `shard_words`. Empty input gives a uniform model."""
    spark = texts.sparkSession
    prepare_workers(spark)
    texts = texts.select("text")
    sum_exprs = [F.sum(name).alias(name) for name in ("words", "count")]
    top_words = (
        _map_in_arrow(texts, _compute_slot_load, _SLOT_LOAD_SCHEMA)
        .groupBy("slot", "leader")
        .agg(*sum_exprs)
    )
    slot_stats = checkpoint(
        top_words.groupBy("slot").agg(
            sum_exprs[0], max_by("leader", "count").alias("leader")
        )
    ).toArrow()
    slots, slot_counts, common_words = (
        column.to_numpy() for column in slot_stats.columns
    )
    bucket_counts = 1 + np.bincount(slots & _NUM_BUCKETS - 1, slot_counts, _NUM_BUCKETS)
    # Spread even a small corpus across all cores, unless the shards would be too small to justify a task each.
    min_shards = min(
        bucket_counts.sum() / _MIN_SHARD_WORDS,
        _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    num_shards = math.ceil(max(bucket_counts.sum() / shard_words, min_shards))
    layout = ShardLayout(
        num_shards,
        np.concatenate([[0], np.cumsum(bucket_counts)])
        / bucket_counts.sum()
        * num_shards,
    )

    has_entries = col("entries") > 0
    trigrams = checkpoint(
        _map_shards(
            _map_in_arrow(texts, partial(_count_trigrams, layout, common_words)),
            _merge_trigrams,
        )
    )
    with scratch_tables(spark, "suffixes") as temp_checkpoint:
        suffixes = _map_in_arrow(
            trigrams.where(has_entries), partial(_count_suffixes, layout)
        )
        merged = temp_checkpoint(
            _map_shards(suffixes, partial(_merge_suffixes, layout))
        )
        packets = trigrams.union(
            checkpoint(_map_shards(merged, partial(_join_unigrams, layout)))
        )

    tallies = {
        kind: np.zeros(5, np.int64)
        for kind in (_TableKind.UNIGRAMS, _TableKind.BIGRAMS, _TableKind.TRIGRAMS)
    }
    for kind, bin_index, total in (
        packets.select("kind", posexplode("tally"))
        .groupBy("kind", "pos")
        .sum("col")
        .collect()
    ):
        tallies[kind][bin_index] = total
    return TrigramModel(packets.where(has_entries), layout, common_words, tallies)


def compute_cross_entropies(
    model: TrigramModel, docs: DataFrame, checkpoint: Materializer, passes: int = 1
) -> DataFrame:
    """Compute the `cross_entropy` of `text` for each `doc` (a long), in nats per token including the end marker.

    Each of the `passes` reads the documents and joins a subset of the shards, which reduces peak shuffle space. A task
    holds one shard of the model in memory and streams the documents' packets against it. A trigram is shuffled once
    per document, however often it occurs there.
    """
    passes = min(passes, model.layout.shards)
    score = partial(_score_shard, model.tallies)
    sum_exprs = [F.sum(name).alias(name) for name in ("log_units", "tokens")]
    partial_sums = []
    for start, stop in pairwise(
        model.layout.shards * pass_index // passes for pass_index in range(passes + 1)
    ):
        build_queries = partial(
            _build_trigram_queries, model.layout, model.common_words, range(start, stop)
        )
        queries = _map_in_arrow(docs.select("doc", "text"), build_queries)
        counts = model.packets.where(col("shard").between(start, stop - 1))
        partial_sums.append(
            checkpoint(
                _map_shards(counts.union(queries), score, _LOG_PROB_SCHEMA)
                .groupBy("doc")
                .agg(*sum_exprs)
            )
        )
    cross_entropy = -col("log_units") / col("tokens") / _UNITS_PER_NAT
    return (
        reduce(DataFrame.union, partial_sums)
        .groupBy("doc")
        .agg(*sum_exprs)
        .select("doc", cross_entropy.alias("cross_entropy"))
    )


def _map_in_arrow(
    df: DataFrame,
    function: Callable[[Batches], Batches],
    schema: pa.Schema = _PACKET_SCHEMA,
) -> DataFrame:
    return df.mapInArrow(function, from_arrow_schema(schema))


def _map_shards(
    packets: DataFrame,
    process_shard: Callable[[int, Tables], Batches],
    schema: pa.Schema = _PACKET_SCHEMA,
) -> DataFrame:
    """Stream each shard's tables through `process_shard`, ordered by table kind."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                find_run_boundaries(batch["shard"].to_numpy(), batch["kind"].to_numpy())
            )
        )
        for shard, group in groupby(runs, lambda batch: batch["shard"][0].as_py()):
            yield from process_shard(shard, _unpack_tables(group))

    return _map_in_arrow(
        packets.repartition("shard").sortWithinPartitions("shard", "kind"),
        process_partition,
        schema,
    )


def _slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def _extract_trigrams(
    texts: pa.Array, common_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text offsets and a table with one entry per trigram occurrence, each with a count of 1."""
    offsets, ids = encode_words(texts)
    table = np.empty((_ROWS_BY_KIND[_TableKind.TRIGRAMS], len(ids)), np.int64)
    table[2], table[3] = compact_word_ids(ids, common_words), 1
    for row in (1, 0):
        table[row, 1:] = table[row + 1, :-1]
        table[row, offsets[:-1]] = BOUNDARY_ID
    return offsets, table


def _compute_slot_load(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count each slot's words and estimate its most frequent one. A poor estimate hurts compression, not scores."""
    slot_counts = np.zeros(_NUM_SLOTS, np.int64)
    top_words = np.empty((2, 0), np.int64)
    for batch in _slice_text_batches(batches):
        ids = encode_words(batch["text"])[1]
        slot_counts += np.bincount(ids & _NUM_SLOTS - 1, minlength=_NUM_SLOTS)
        candidates = _sum_counts(np.hstack([top_words, [ids, np.ones_like(ids)]]))
        ranked = candidates.take(np.argsort(-candidates[1]), axis=1)
        top_words = ranked.take(
            np.unique(ranked[0] & _NUM_SLOTS - 1, return_index=True)[1], axis=1
        )
    yield pa.record_batch(
        [np.flatnonzero(slot_counts), slot_counts[slot_counts > 0], *top_words],
        _SLOT_LOAD_SCHEMA,
    )


def _count_trigrams(
    layout: ShardLayout, common_words: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_text_batches(batches):
        table = _sum_counts(_extract_trigrams(batch["text"], common_words)[1])
        yield _pack_table(_TableKind.TRIGRAMS, layout.trigram_shards(table), table)


def _merge_trigrams(shard: int, tables: Tables) -> Iterator[pa.RecordBatch]:
    table = _sort_for_compression(_merge(_TableKind.TRIGRAMS, tables))
    yield _pack_table(_TableKind.TRIGRAMS, shard, table)
    yield _build_count_histogram(_TableKind.TRIGRAMS, shard, table[-1])


def _count_suffixes(layout: ShardLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute partial continuation counts: the number of distinct trigrams that end in each bigram."""
    for _, trigrams in _unpack_tables(batches):
        table = _sum_counts(np.vstack([trigrams[1:3], np.ones_like(trigrams[0])]))
        yield _pack_table(
            _TableKind.SUFFIXES, layout.shard_of(table[1], table[0]), table
        )


def _merge_suffixes(
    layout: ShardLayout, shard: int, tables: Tables
) -> Iterator[pa.RecordBatch]:
    """Merge bigram counts, and replicate each word's partial continuation count to all shards of that word."""
    table = _sort_for_compression(_merge(_TableKind.SUFFIXES, tables))
    yield _pack_table(_TableKind.SUFFIXES, shard, table)
    yield _pack_table(
        _TableKind.UNIGRAMS,
        *layout.copies(_sum_counts(np.vstack([table[1], np.ones_like(table[1])])))
    )


def _join_unigrams(
    layout: ShardLayout, shard: int, tables: Tables
) -> Iterator[pa.RecordBatch]:
    """Merge unigrams, join each bigram to its last word's count, and replicate it to all shards of its first word."""
    for kind, group in groupby(tables, lambda pair: pair[0]):
        if kind == _TableKind.UNIGRAMS:
            unigrams = _merge(kind, group)
            get_unigram_counts = _build_lookup(*unigrams, 0)
            yield _pack_table(kind, shard, unigrams)
            # Count a word that spans several shards only in the first, to avoid double counting.
            yield _build_count_histogram(
                kind, shard, unigrams[1][layout.shard_of(unigrams[0], 0) == shard]
            )
            continue
        for _, (first_words, last_words, counts) in group:
            yield _pack_table(
                _TableKind.BIGRAMS,
                *layout.copies(
                    np.vstack(
                        [
                            first_words,
                            last_words,
                            get_unigram_counts(last_words),
                            counts,
                        ]
                    )
                )
            )
            yield _build_count_histogram(_TableKind.BIGRAMS, shard, counts)


def _build_trigram_queries(
    layout: ShardLayout, common_words: np.ndarray, wanted: range, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct trigrams and their counts, restricted to the `wanted` shard range."""
    for batch in _slice_text_batches(batches):
        offsets, trigrams = _extract_trigrams(batch["text"], common_words)
        shards = layout.trigram_shards(trigrams)
        selected_indices = np.flatnonzero(
            (shards >= wanted.start) & (shards < wanted.stop)
        )
        doc_ids = np.repeat(
            batch["doc"].to_numpy(), np.diff(np.searchsorted(selected_indices, offsets))
        )
        table = _sum_counts(
            np.vstack([doc_ids, trigrams.take(selected_indices, axis=1)])
        )
        yield _pack_table(_TableKind.QUERIES, layout.trigram_shards(table[1:]), table)


def _score_shard(
    tallies: dict[_TableKind, np.ndarray], shard: int, tables: Tables
) -> Iterator[pa.RecordBatch]:
    """Sum this shard's contribution to each document's log probability.

    A shard has the unigrams of its middle words, but has that of a last word only if the bigram was seen in training.
    Otherwise that unigram is just a multiplicative factor. Each trigram probability is therefore divided by the unigram
    probability of its last word and multiplied by that of its middle word. Over a whole text the middle words and last
    words are the same, so these factors cancel and the product is unchanged.
    """
    model = {kind: _merge(kind, []) for kind in tallies}
    for kind, group in groupby(tables, lambda pair: pair[0]):
        if kind != _TableKind.QUERIES:
            model[kind] = np.hstack([table for _, table in group])
            continue
        bigrams, trigrams = (
            NgramOrder(
                model[order][:length],
                model[order][-1],
                estimate_discounts(tallies[order]),
            )
            for order, length in ((_TableKind.BIGRAMS, 2), (_TableKind.TRIGRAMS, 3))
        )
        get_middle_word_probs = _build_unigram_lookup(
            tallies, model[_TableKind.UNIGRAMS]
        )
        get_last_word_probs = _build_unigram_lookup(
            tallies, model[_TableKind.BIGRAMS][:-1]
        )
        model.clear()
        for _, table in group:
            doc_ids, ngrams, counts = table[0], table[1:-1], table[-1]
            unigram_probs = get_last_word_probs(_hash_ngrams(ngrams[1:]))
            prob_ratios = (
                trigrams.interpolate(
                    ngrams, bigrams.interpolate(ngrams[1:], unigram_probs)
                )
                / unigram_probs
            )
            log_units = np.rint(
                np.log(prob_ratios * get_middle_word_probs(_hash_ngrams(ngrams[1:2])))
                * _UNITS_PER_NAT
            ).astype(np.int64)
            starts = find_run_boundaries(doc_ids)[:-1]
            sums = [
                np.add.reduceat(values, starts)
                for values in (log_units * counts, counts)
            ]
            yield pa.record_batch([doc_ids[starts], *sums], _LOG_PROB_SCHEMA)


def _build_unigram_lookup(
    tallies: dict[_TableKind, np.ndarray], table: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a probability lookup from unigram counts; missing keys get the out-of-vocabulary (OOV) probability.

    The discount mass is spread evenly over the vocabulary plus one OOV word. An empty model is uniform over all ids.
    """
    histogram = tallies[_TableKind.UNIGRAMS]
    total = tallies[_TableKind.BIGRAMS].sum()
    counts = table[-1]
    discounts = estimate_discounts(histogram)
    discount_mass = discounts @ [histogram[0], histogram[1], histogram[2:].sum()]
    oov_prob = (
        discount_mass / total / (histogram.sum() + 1) if total else 1 / WORD_ID_SPACE
    )
    return _build_lookup(
        _hash_ngrams(table[:-1]),
        (counts - discounts[np.minimum(counts, 3) - 1]) / total + oov_prob,
        oov_prob,
    )


def _pack_table(
    kind: _TableKind, shards: np.ndarray | int, table: np.ndarray
) -> pa.RecordBatch:
    """Serialize a table into packets by shard. Entries are compressed because word ids repeat frequently."""
    shards = np.broadcast_to(shards, table[0].shape)
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    # Keep rows small, since Spark reads and buffers thousands at a time.
    bounds = find_run_boundaries(
        shards[order], np.arange(len(order)) // _PACKET_ENTRIES
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(table.take(order[start:end], axis=1).tobytes())
        for start, end in pairwise(bounds.tolist())
    ]
    header_columns = [
        shards[order[bounds[:-1]]],
        np.full(len(payloads), int(kind)),
        np.diff(bounds),
    ]
    return pa.record_batch(
        [*header_columns, payloads, [None] * len(payloads)], _PACKET_SCHEMA
    )


def _unpack_tables(batches: Batches) -> Iterator[tuple[_TableKind, np.ndarray]]:
    """Deserialize packets into tables of bounded size. Each batch must contain a single table kind."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for start, end in pairwise(
            find_run_boundaries(
                lengths_to_offsets(batch["entries"].to_numpy())[:-1]
                // _UNPACKED_ENTRIES
            )
        ):
            kind = _TableKind(batch["kind"][start].as_py())
            payloads = map(decompress, batch["table"][start:end].to_pylist())
            yield kind, np.hstack(
                [
                    np.frombuffer(payload, np.int64).reshape(_ROWS_BY_KIND[kind], -1)
                    for payload in payloads
                ]
            )


def _build_count_histogram(
    kind: _TableKind, shard: int, counts: np.ndarray
) -> pa.RecordBatch:
    histogram = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
    return pa.record_batch(
        [[shard], [int(kind)], [0], [None], [histogram.tolist()]], _PACKET_SCHEMA
    )


def _merge(kind: _TableKind, tables: Tables) -> np.ndarray:
    merged = np.empty((_ROWS_BY_KIND[kind], 0), np.int64)
    for _, table in tables:
        merged = _sum_counts(np.hstack([merged, table]))
    return merged


def _sum_counts(table: np.ndarray) -> np.ndarray:
    """Sum the counts of entries with the same key, in order of first appearance."""
    group_ids, keys = pd.factorize(_hash_ngrams(table[:-1]))
    representative_indices = np.empty(len(keys), np.int64)
    representative_indices[group_ids] = np.arange(len(group_ids))
    totals = table.take(representative_indices, axis=1)
    totals[-1] = np.bincount(group_ids, table[-1])
    return totals


def _sort_for_compression(table: np.ndarray) -> np.ndarray:
    """Cluster entries by their second word, then their first, to improve compression."""
    return table.take(np.argsort(table[1] << 32 | table[0] & 2**32 - 1), axis=1)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each column to 64 bits. Every step is invertible, so columns differing in just one row never collide."""
    keys, *remaining_rows = ngrams.view(np.uint64)
    for words in remaining_rows:
        keys = keys * _HASH_MULTIPLIER
        keys ^= keys >> np.uint64(32)
        keys += words
    return keys


def _build_lookup(
    keys: np.ndarray, values: np.ndarray, default: float
) -> Callable[[np.ndarray], np.ndarray]:
    # `get_indexer` returns -1 for a missing key, which selects the appended default.
    index, values = pd.Index(keys), np.append(values, default)
    return lambda wanted: values[index.get_indexer(wanted)]
