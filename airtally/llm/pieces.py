"""SentencePiece encoding and decoding for unigram and byte-pair encoding (BPE) models."""

import gc
import os
from array import array
from collections.abc import Iterable
from enum import IntEnum
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from airtally.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    lengths_to_offsets,
)
from airtally.llm.columns import named, to_valid_utf8
from airtally.llm.tasks import add_columns
from airtally.llm.viterbi import Lattice, MergeLattice
from airtally.storage.paths import HadoopPath

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
_MAX_CACHED_SEGMENTS = 300_000
_MAX_CACHED_SEGMENT_LENGTH = 64
# Protobuf field numbers and enum values in the SentencePiece model file.
_PIECES, _TRAINER_SPEC, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_LATTICES = {1: Lattice, 2: MergeLattice}
_PieceType = IntEnum("_PieceType", "NORMAL UNKNOWN CONTROL USER_DEFINED UNUSED BYTE")


def encode(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add `ids`, `n_tokens` and `round_trip`, which indicates whether the ids decode to exactly the input text.

    The round trip fails when normalization is lossy; every model treats its whitespace marker, U+2581, as a space.
    `model_path` defaults to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable.

    Existing columns with these names are replaced. Every row, including duplicates, is encoded without truncation or
    a shuffle. Null text is treated as empty and produces no ids. Empty input returns an empty result.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> tuple:
        codec = _get_codec(model.value)
        ids = codec.encode(texts)
        return (
            ids,
            pc.list_value_length(ids).cast(pa.int64()),
            pc.equal(codec.decode(ids), texts),
        )

    return add_columns(
        docs,
        encode_batch,
        [to_valid_utf8(text_column)],
        "ids array<int>, n_tokens long, round_trip boolean",
    )


def decode(
    df: DataFrame, model_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` column, replacing any existing column with that name.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    model = _broadcast_model(df.sparkSession, model_path)
    return add_columns(
        df,
        lambda ids: [_get_codec(model.value).decode(ids)],
        [named(ids_column)],
        "decoded string",
    )


class Codec:
    """Batch encoder and decoder. Uses the SentencePiece library only to read the vocabulary and normalize text."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        fields = _parse_protobuf_fields(model)
        types = [
            _parse_protobuf_fields(piece).get(_PIECE_TYPE, [_PieceType.NORMAL])[-1]
            for piece in fields[_PIECES]
        ]
        model_type = _parse_protobuf_fields(
            b"".join(fields.get(_TRAINER_SPEC, []))
        ).get(_MODEL_TYPE, [1])[-1]
        if model_type not in _LATTICES or {
            _PieceType.USER_DEFINED,
            _PieceType.UNUSED,
        } & set(types):
            raise ValueError(
                "only unigram and byte-pair models without user-defined or unused pieces are supported"
            )
        pieces = list(
            enumerate(zip(map(self._processor.id_to_piece, range(len(types))), types))
        )
        self._ids = {
            piece: id_ for id_, (piece, kind) in pieces if kind == _PieceType.NORMAL
        }
        self._byte_ids = {
            int(piece[1:-1], 16): id_
            for id_, (piece, kind) in pieces
            if kind == _PieceType.BYTE
        }
        self._unknown_id = self._processor.unk_id()
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, kind) for _, (piece, kind) in pieces], pa.binary()
        )
        self._added_prefix = (
            b" " if self._processor.normalize("a").startswith(_SPACE) else b""
        )
        self._never_joined = _never_joined(self._ids)
        self._remembered: dict[bytes, bytes] = {}
        scores = {
            piece: self._processor.get_score(id_) for piece, id_ in self._ids.items()
        }
        self.lattice = _LATTICES[model_type](scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text.

        All lattice paths converge between characters that are never adjacent in a piece, e.g. before a word or comma.
        A segment between two such boundaries has the same ids in any context, so only cache misses use the lattice.
        """
        normalized = [
            self._processor.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        text_offsets, data = unpack_binary_array(pa.array(normalized, pa.binary()))
        is_boundary = np.concatenate(
            [[True], self._never_joined[_byte_pairs(data)], [True]]
        )[: len(data) + 1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = build_binary_array(boundaries, data).dictionary_encode()
        get_cached = self._remembered.get
        packed = [
            get_cached(text) or self._encode_anew(text)
            for text in segments.dictionary.to_numpy(False)
        ]
        byte_offsets, id_bytes = unpack_binary_array(
            pa.array(packed, pa.binary()).take(segments.indices)
        )
        id_offsets = byte_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return self._joining_unknowns(id_offsets, id_bytes.view(np.int32))

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        piece_offsets, data = unpack_binary_array(self._surfaces.take(valid_ids))
        texts = build_binary_array(
            piece_offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
            data,
        )
        decoded = [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in texts.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _encode_anew(self, segment: bytes) -> bytes:
        ids = array("i")
        for piece in self.lattice.segment(segment.decode()):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown_id)
                    for byte in piece.encode()
                )
        packed = ids.tobytes()
        if len(self._remembered) >= _MAX_CACHED_SEGMENTS:
            # Frequent segments tend to be cached early, so evict the newest half.
            for _ in range(_MAX_CACHED_SEGMENTS // 2):
                self._remembered.popitem()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._remembered[segment] = packed
        return packed

    def _joining_unknowns(self, offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each text into one, for models without byte fallback."""
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        repeat_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return build_list_array(
            offsets - np.searchsorted(repeat_indices, offsets),
            np.delete(ids, repeat_indices),
        )


class _CodecCache:
    """Caches a codec across tasks to reuse its segment cache, and evicts it after an idle timeout."""

    def __init__(self, idle_seconds: float) -> None:
        self._idle_seconds = idle_seconds
        self._load = lru_cache(maxsize=1)(Codec)
        self._expiry: Timer | None = None

    def __call__(self, model: bytes) -> Codec:
        if self._expiry:
            self._expiry.cancel()
        codec = self._load(model)
        self._expiry = Timer(self._idle_seconds, self._free)
        self._expiry.daemon = True
        self._expiry.start()
        return codec

    def _free(self) -> None:
        self._load.cache_clear()
        gc.collect()


_codec_cache = _CodecCache(idle_seconds=10)


def _get_codec(model: bytes) -> Codec:
    """Return the process-local codec. Tasks call this so the cache is not serialized into their closures."""
    return _codec_cache(model)


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    path = (
        model_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return spark.sparkContext.broadcast(HadoopPath.of(spark, path).read_bytes())


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _never_joined(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that occur in no piece and whose second byte starts a character."""
    is_boundary = np.arange(2**16) & 0xC0 != 0x80
    # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
    is_boundary[
        _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8))
    ] = False
    return is_boundary


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == _PieceType.BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {_PieceType.UNKNOWN: " ⁇ ", _PieceType.CONTROL: ""}
        .get(kind, piece.replace(_SPACE, " "))
        .encode()
    )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse protobuf values by field number. Needed because the library does not expose piece and model types."""
    fields: dict[int, list] = {}
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, position = message[position : position + size], position + size
        fields.setdefault(field_number, []).append(value)
    return fields
