"""Exact near-duplicate detection for embeddings, using int8-quantized dot products to prefilter candidate pairs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from airtally.llm.arrays import unpack_list_array
from airtally.llm.columns import named
from airtally.llm.links import (
    TILE_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_components,
    summarize_tile,
)
from airtally.llm.shuffles import split_groups, workspace
from airtally.llm.tasks import prepare_workers
from airtally.storage.scratch import materialize

_MAX_QUANTIZED_VALUE = 127
# Much larger than the rounding error of the upper bounds, which are computed in double precision.
_ROUNDING_TOLERANCE = 1e-9
_CHUNK_ROWS = 256
_RECHECK_VALUES = 2**18


@dataclass(frozen=True)
class Quantized:
    """Int8-quantized unit vectors. `scales[i] * codes[i]` approximates vector `i` with L2 error `errors[i]`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantized":
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def upper_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair of rows indexed by `left` and `right`.

        By the Cauchy-Schwarz inequality, quantization errors e and f change the dot product of two unit vectors
        by at most e + f + ef.
        """
        # BLAS has no integer matrix multiplication, so use a float type that represents these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        dot_products = (
            self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        )
        margins = np.outer(1 + self.errors[left], 1 + self.errors[right]) - (
            1 - _ROUNDING_TOLERANCE
        )
        return dot_products * np.outer(self.scales[left], self.scales[right]) + margins


def near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_rows: int = 2048,
) -> DataFrame:
    """Link vectors that share a label and have a double-precision cosine similarity of at least `threshold`.

    Returns each row's ID, `n_links` (number of direct neighbors), `component_id` (smallest ID in its connected
    component) and `kept` (whether its ID equals `component_id`).

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a null or non-finite
    element. Vectors of different dimensions never link. Duplicate rows count as separate vectors, so they link to
    each other and get the same result. Null IDs link normally but are ignored when choosing `component_id`. Other
    columns are ignored, and empty input produces an empty result.

    Identical vectors are deduplicated before comparison, then the distinct vectors are partitioned into blocks of
    about `block_rows`. Each task compares two blocks at a time, so the work is quadratic in the number of vectors
    per label but evenly distributed across the cluster.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    prepare_workers(vectors_df.sparkSession)
    df = vectors_df.select(*map(named, (id_column, vector_column, label_column))).toDF(
        "id", "vector", "label"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    fingerprint = when(is_valid, unhex(sha2(to_json(struct("label", "vector")), 256)))
    with workspace(vectors_df.sparkSession, "embeddings") as checkpoint:
        members_df = checkpoint(
            df.withColumns(
                {"fingerprint": fingerprint, "row": monotonically_increasing_id()}
            )
        )
        nodes_df = checkpoint(
            group_exact_duplicates(members_df, "label", "vector").withColumn(
                "length", size("vector")
            )
        )
        tiles = (
            split_groups(
                nodes_df, ["label", "length"], lit(1), block_rows, "node", checkpoint
            )
            .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
            .withColumns(
                {"low": least("part", "other"), "high": greatest("part", "other")}
            )
            .select(
                "label", "length", "low", "high", "part", "node", "copies", "vector"
            )
            .groupBy("label", "length", "low", "high")
        )
        summaries_df = checkpoint(
            tiles.applyInArrow(
                lambda tile: _find_tile_edges(tile, threshold), TILE_SUMMARY_SCHEMA
            )
        )
        components_df = assign_components(
            members_df.select("id", "fingerprint", "row"),
            nodes_df,
            summaries_df,
            checkpoint,
        )
        is_representative = col("id").eqNullSafe(col("component_id")).alias("kept")
        result_df = materialize(
            components_df.select("id", "n_links", "component_id", is_representative)
        )
    return result_df.withColumnRenamed("id", id_column)


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = (
        unpack_list_array(tile["vector"])[1]
        .astype(np.float64)
        .reshape(tile.num_rows, -1)
    )
    # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow in the squared norms.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    quantized = Quantized.of(vectors / np.sqrt(squared_norms)[:, None])
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    block_ids = tile["part"].to_numpy()
    rows, columns = (
        np.flatnonzero(block_ids == block_id).astype(np.int32)
        for block_id in (low_block, high_block)
    )
    edges = [np.empty((2, 0), np.int32)]
    for chunk in np.array_split(rows, len(rows) // _CHUNK_ROWS + 1):
        candidate_mask = quantized.upper_bounds(chunk, columns) >= threshold
        if low_block == high_block:
            candidate_mask &= chunk[:, None] < columns
        left, right = np.nonzero(candidate_mask)
        candidates = np.stack([chunk[left], columns[right]])
        for pairs in np.array_split(
            candidates, len(left) * vectors.shape[1] // _RECHECK_VALUES + 1, axis=1
        ):
            similarities = np.einsum("ij,ij->i", *vectors[pairs]) / np.sqrt(
                squared_norms[pairs].prod(axis=0)
            )
            edges.append(pairs[:, similarities >= threshold])
    return summarize_tile(tile, *np.concatenate(edges, axis=1))
