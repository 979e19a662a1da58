"""Detect and remove benchmark contamination using a generalized suffix automaton of the benchmark items."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from airtally.llm.arrays import find_run_boundaries
from airtally.llm.columns import to_valid_utf8, unpack_row, pack_row
from airtally.llm.tasks import add_columns
from airtally.llm.words import NON_ALPHANUMERIC, split_words
from airtally.storage.scratch import materialize

_WORD = re.compile(f"[^{re.escape(NON_ALPHANUMERIC.decode())}]+")
# Replaces a removed passage. It counts as a word, so the surrounding words cannot form a new matching n-gram.
_REMOVAL_MARKER = "…"
_PASSAGES_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"n_words long, n_hit long, longest_match long, items array<string>, passages {_PASSAGES_TYPE}, cut string"
_OUTPUT_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "items",
    "passages",
    "clean_text",
    "kept",
)


class SuffixAutomaton:
    """Matches any contiguous word sequence in the benchmark and maps each n-gram to its source items."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: pa.Array, ngram_size: int
    ) -> None:
        words = split_words(texts, NON_ALPHANUMERIC)
        items = [codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])]
        self.vocabulary = words.vocabulary
        self.shortest_window = min([ngram_size, *(len(item) for item in items if item)])
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item_id, item in zip(item_ids, items):
            self._register_windows(item_id, item, min(ngram_size, len(item)))
        self._next_with_windows = [0] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            link = self._links[state]
            self._next_with_windows[state] = (
                link if link in self._windows else self._next_with_windows[link]
            )

    def occurrences(
        self, words: Iterable[int]
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Scan in-vocabulary words and yield (start, end, current match length, item IDs) for each matching n-gram."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length = match_length + 1
            suffix = state if match_length >= self.shortest_window else 0
            while suffix:
                for length, item_ids in self._windows.get(suffix, {}).items():
                    if length <= match_length:
                        yield end - length, end, match_length, item_ids
                suffix = self._next_with_windows[suffix]

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        state = self._add_state(self._lengths[last] + 1, {}, 0)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_successor(last, word)
        return state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            self._lengths[state] + 1, dict(self._moves[target]), self._links[target]
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self._lengths.append(length)
        self._moves.append(transitions)
        self._links.append(suffix_link)
        return len(self._links) - 1

    def _register_windows(
        self, item_id: str | None, item: list[int], length: int
    ) -> None:
        state = 0
        for end, word in enumerate(item, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= length:
                state = self._links[state]
            if end >= length:
                self._windows.setdefault(state, {}).setdefault(length, set()).add(
                    item_id
                )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 10,
    max_coverage: float = 0.5,
    text_column: str = "text",
    automaton_bytes: int = 2_000_000,
) -> DataFrame:
    """Detect and remove passages in `docs_df` that share word n-grams with `benchmark_df` (`item_id`, `text`).

    Items shorter than `ngram_size` words must match in full. Text is tokenized on non-alphanumeric ASCII characters,
    and only A to Z are lowercased. Adds the following columns, replacing any with the same name:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a matching n-gram.
    - `passages`: the matched spans, as word offsets.
    - `longest_match`: the length of the longest match within a single item.
    - `items`: the distinct IDs of the matched items, sorted lexicographically.
    - `clean_text`: the text with each matched passage replaced by an ellipsis.
    - `kept`: false if the fraction of matched words exceeds `max_coverage`.

    Every row is scanned in full, including duplicates. Null text has no words and stays null. Items without words
    never match, and items with a null ID match but are omitted from `items`. An empty benchmark leaves all text
    unchanged.

    The benchmark is split into shards of about `automaton_bytes` to bound the size of each broadcast automaton.
    Each shard takes one pass over the documents; sharding does not affect the result.
    """
    df = docs_df.select(
        pack_row(docs_df),
        to_valid_utf8(text_column).alias("text"),
        lit(0).cast("long").alias("longest_match"),
        array().cast("array<string>").alias("items"),
        array().cast(_PASSAGES_TYPE).alias("passages"),
    )
    inputs = [col(name) for name in ("text", "longest_match", "items", "passages")]
    for shard, automaton in enumerate(
        _broadcast_automata(benchmark_df, ngram_size, automaton_bytes)
    ):
        df = add_columns(
            materialize(df) if shard else df,
            partial(_scan_batch, automaton),
            inputs,
            _MATCHES_SCHEMA,
        )
    result_df = df.withColumns(
        {
            "clean_text": coalesce("cut", col("row")[text_column]),
            "kept": col("n_hit") <= max_coverage * col("n_words"),
        }
    )
    return unpack_row(result_df, _OUTPUT_COLUMNS)


def _broadcast_automata(
    benchmark_df: DataFrame, ngram_size: int, automaton_bytes: int
) -> Iterator[Broadcast]:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
    for shard in range(num_shards):
        table = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        automaton = SuffixAutomaton(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), ngram_size
        )
        yield benchmark_df.sparkSession.sparkContext.broadcast(automaton)


@dataclass
class _MatchAccumulator:
    longest_match: int
    items: set[str | None]
    ranges: list[tuple[int, int]]

    def passages(self) -> list[tuple[int, int]]:
        merged: list[tuple[int, int]] = []
        for start, end in sorted(self.ranges):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        return merged


def _scan_batch(shared: Broadcast, texts: pa.Array, *earlier: pa.Array) -> tuple:
    """Scan a batch with one broadcast automaton and merge its matches with those from earlier passes."""
    automaton: SuffixAutomaton = shared.value
    accumulators = [
        _MatchAccumulator(
            longest_match,
            set(item_ids),
            [(passage["start"], passage["end"]) for passage in passages],
        )
        for longest_match, item_ids, passages in zip(
            *(column.to_pylist() for column in earlier)
        )
    ]
    words = split_words(texts, NON_ALPHANUMERIC)
    codes = (
        pc.index_in(words.vocabulary, automaton.vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    # An out-of-vocabulary word resets the automaton, so only runs of in-vocabulary words are scanned.
    row_indices = words.rows
    bounds = find_run_boundaries(codes >= 0, row_indices)
    for run in np.flatnonzero(
        (codes[bounds[:-1]] >= 0) & (np.diff(bounds) >= automaton.shortest_window)
    ):
        row = row_indices[bounds[run]]
        acc, run_offset = accumulators[row], int(bounds[run] - words.offsets[row])
        for start, end, match_length, item_ids in automaton.occurrences(
            codes[bounds[run] : bounds[run + 1]].tolist()
        ):
            acc.ranges.append((run_offset + start, run_offset + end))
            acc.longest_match = max(acc.longest_match, match_length)
            acc.items |= item_ids
    passages = [acc.passages() for acc in accumulators]
    return (
        words.counts,
        [sum(end - start for start, end in ranges) for ranges in passages],
        [acc.longest_match for acc in accumulators],
        [sorted(acc.items - {None}) for acc in accumulators],
        passages,
        [
            _remove_passages(texts[row].as_py(), ranges) if ranges else None
            for row, ranges in enumerate(passages)
        ],
    )


def _remove_passages(text: str, passages: list[tuple[int, int]]) -> str:
    word_spans = [word.span() for word in _WORD.finditer(text)]
    starts = [0, *(word_spans[end - 1][1] for _, end in passages)]
    ends = [*(word_spans[start][0] for start, _ in passages), len(text)]
    return _REMOVAL_MARKER.join(text[start:end] for start, end in zip(starts, ends))
