import os
import random
import struct
import weakref
from itertools import cycle, islice
from pathlib import Path
from threading import Event

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from airtally.llm import queries
from airtally.llm.pieces import DEFAULT_MODEL, Codec, _CodecCache, decode, encode
from airtally.llm.viterbi import Lattice
from tests.llm.support import (
    DOCS_SCHEMA,
    create_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def codec(library) -> Codec:
    return Codec(library.serialized_model_proto())


def generate_piece_scores(seed: int, alphabet: str) -> dict[str, float]:
    rng = random.Random(seed)
    pieces = [
        *alphabet,
        *("".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(40)),
    ]
    return {piece: -rng.randrange(1, 4000) / 256 for piece in pieces}


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Manually serialize a SentencePiece model protobuf with the given pieces plus `<unk>`."""
    entries = [
        (b"<unk>", 0.0, 2),
        *((piece.encode(), score, 1) for piece, score in scores.items()),
    ]
    wire_format = b"\x0a%c%b\x15%b\x18%c"
    messages = [
        wire_format % (len(text), text, struct.pack("<f", score), piece_type)
        for text, score, piece_type in entries
    ]
    return b"".join(b"\x0a%c%b" % (len(message), message) for message in messages)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("thes in▁=-\n梦😀", max_size=200),
        min_size=1,
        max_size=4,
    )
)
def test_bpe_encoding_and_decoding_match_sentencepiece(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("alphabet", ["abc", "ab▁"])
def test_unigram_ids_match_sentencepiece(alphabet):
    model = build_unigram_model(generate_piece_scores(1, alphabet) | {"▁": -3.0})
    texts = [
        "".join(random.Random(seed).choices("aaabbbc z", k=seed)) for seed in range(200)
    ]
    assert Codec(model).encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


@pytest.mark.parametrize("seed", range(5))
def test_streaming_viterbi_matches_full_lattice_best_score(seed):
    scores = generate_piece_scores(seed, "ab")
    text = "".join(random.Random(seed).choices("ab", k=3000)) + "a" * 501
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[end - len(piece)] + scores[piece]
                for piece in scores
                if text.endswith(piece, 0, end)
            )
        )
    path = list(Lattice(scores).segment(text))
    assert (
        "".join(path) == text
        and sum(scores[piece] for piece in path) == best_scores[-1]
    )


def test_segments_infinite_stream_with_bounded_lookahead(codec):
    consumed_chars = []
    stream = (
        consumed_chars.append(char) or char
        for char in cycle("".join(generate_words(1, 500)))
    )
    emitted_length = 0
    for piece in islice(codec.lattice.segment(stream), 20_000):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length <= 32


def test_codec_cache_evicts_after_idle_timeout():
    model = build_unigram_model({"▁": -1.0})
    cache = _CodecCache(idle_seconds=0.5)
    freed = Event()
    weakref.finalize(cache(model), freed.set)
    assert cache(model) is cache(model) and not freed.is_set()
    assert freed.wait(10)


def test_handles_edge_case_rows(spark, library):
    texts = [
        None,
        "",
        " ",
        "<s> \x00\t",
        "a▁b",
        "".join(generate_words(1, 50_000)),
        " ".join(generate_words(2, 600_000)),
        "x",
        "x",
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(None, text) for text in texts], DOCS_SCHEMA),
        "ids",
        "decoded",
    )
    for row in decode(encode(docs)).collect():
        text = row.text or ""
        assert row.ids == library.encode(text) and row.n_tokens == len(row.ids)
        assert row.decoded == text.replace("▁", " ") and row.round_trip == (
            "▁" not in text
        )
        assert row.row == "my row"
    assert decode(encode(create_docs_df(spark, []))).collect() == []


def test_decodes_edge_case_ids(spark, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None, -1, 32_000],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded = decode(
        spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    )
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == list(
        enumerate(["", "", "hi", "⁇  ⁇  ⁇ ", "\ufffd"])
    )


def test_query_ids_match_sentencepiece_for_every_document(spark, sample_dir, library):
    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, library.encode(text), True) for doc_id, text in docs]
    assert (
        collect_sorted_rows(
            queries.piece_ids(spark, sample_dir), "doc_id", "ids", "round_trip"
        )
        == expected
    )
