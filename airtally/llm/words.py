"""Tokenize a batch of texts into dictionary-encoded words, so that Python processes each distinct word once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtally.llm.arrays import build_binary_array, unpack_binary_array

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split on runs of the ASCII `separators`, which must include all whitespace."""
    translation_table = bytes(
        ord(" ") if code in separators else code for code in range(256)
    ).lower()
    offsets, data = unpack_binary_array(texts)
    tokens = pc.ascii_split_whitespace(
        build_binary_array(offsets, data.tobytes().translate(translation_table)).view(
            pa.string()
        )
    )
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Drop the empty tokens produced by leading and trailing separators.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
