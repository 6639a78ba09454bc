"""Find near-duplicate embeddings by collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector
collides with those that fall in a window centred on it. Similar vectors collide in most projections
and dissimilar ones in few, so exact cosine similarity is computed only for pairs that reach a
minimum collision count, derived from the target recall.

A window holds a fixed fraction of the vectors, so collision counting alone is still quadratic. A
large label is therefore first partitioned into cells (LSH buckets) by the signs of additional
projections, using as many independent hash tables as the target recall requires.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.linking import group_rows, link_classes, seniority
from ledger_lake.llm.workspace import Workspace
from ledger_lake.operators.lookup import lookup_join
from ledger_lake.sources.scratch import materialize

_NUM_PROJECTIONS = 48
# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_HALF_WINDOW = 1.5
_PAIR_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds a pair at the threshold with probability at least ``recall``.

    More similar pairs are more likely to be found. The false negative budget is split evenly
    between cell assignment and collision counting.
    """

    threshold: float = 0.93
    recall: float = 0.999
    tile_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def least_collisions(self) -> int:
        """Return the highest collision count cutoff that still meets the target recall."""
        p_hit = math.erf(_HALF_WINDOW / math.sqrt(2))
        p_miss = 0.0
        for count in range(_NUM_PROJECTIONS):
            p_miss += (
                math.comb(_NUM_PROJECTIONS, count)
                * p_hit**count
                * (1 - p_hit) ** (_NUM_PROJECTIONS - count)
            )
            if p_miss > (1 - self.recall) / 2:
                return count
        return _NUM_PROJECTIONS

    def n_tables(self, n_bits: int) -> int:
        """Return the number of hash tables needed to meet the recall with ``n_bits`` sign bits."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - p_same_cell)) if n_bits else 1
        )

    def n_signs(self, n_vectors: int) -> int:
        """Return the number of sign bits that minimises comparisons for a label of this size."""
        return min(
            range(n_vectors.bit_length()),
            key=lambda n_bits: self.n_tables(n_bits)
            * max(n_vectors / 2**n_bits, self.tile_size),
        )

    def place(self, vectors: pa.Array, label_sizes: pa.Array) -> pa.Array:
        """Return each vector's cell in every hash table."""
        shapes = np.column_stack(
            [vectors.value_lengths().to_numpy(), label_sizes.to_numpy()]
        )
        unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        assignments = [None] * len(vectors)
        for shape_id, (_, label_size) in enumerate(unique_shapes.tolist()):
            rows = np.flatnonzero(shape_ids == shape_id)
            n_bits = self.n_signs(label_size)
            cells = self._cells(
                _to_scaled_matrix(vectors.take(rows)), n_bits, self.n_tables(n_bits)
            )
            for row, row_cells in zip(rows, cells.T):
                assignments[row] = row_cells
        return pa.array(assignments, pa.list_(pa.int64()))

    def compare(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Return the match matrix of two tiles, excluding pairs compared in an earlier table."""
        left_vectors = _to_scaled_matrix(left.field("vector"))
        right_vectors = _to_scaled_matrix(right.field("vector"))
        left_norms = np.linalg.norm(left_vectors, axis=1)
        right_norms = np.linalg.norm(right_vectors, axis=1)
        collisions = self._collisions(
            left_vectors / left_norms[:, None], right_vectors / right_norms[:, None]
        )
        is_match = collisions >= self.least_collisions()

        n_bits = self.n_signs(left[0]["label_size"].as_py())
        table_idx = left[0]["table"].as_py()
        for cells in zip(
            self._cells(left_vectors, n_bits, table_idx),
            self._cells(right_vectors, n_bits, table_idx),
        ):
            is_match &= np.not_equal.outer(*cells)

        candidates = np.argwhere(is_match)
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            i, j = candidates[start : start + _PAIR_BATCH_SIZE].T
            dot_products = np.einsum("ij,ij->i", left_vectors[i], right_vectors[j])
            is_match[i, j] = (
                dot_products / (left_norms[i] * right_norms[j]) >= self.threshold
            )
        return is_match

    def _collisions(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count, per query and point, the projections where the point is in the query's window."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (_NUM_PROJECTIONS, points.shape[1])
        )
        radius = _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold)
        # Ranks are unsigned, so a rank below the window wraps around and fails the upper bound too.
        rank_type = np.min_scalar_type(2 * len(points))
        counts = np.zeros((len(queries), len(points)), dtype=np.uint8)
        for centres, values in zip(directions @ queries.T, directions @ points.T):
            order = np.argsort(values)
            ranks = np.argsort(order).astype(rank_type)
            window_bounds = np.searchsorted(
                values[order], [centres - radius, centres + radius]
            )
            start, end = window_bounds.astype(rank_type)[:, :, None]
            counts += (ranks - start < end - start).view(np.uint8)
        return counts

    def _cells(self, vectors: np.ndarray, n_bits: int, n_tables: int) -> np.ndarray:
        """Return the vectors' cell ids in the first ``n_tables`` hash tables, one row per table."""
        shape = (n_tables, n_bits, vectors.shape[1])
        sign_bits = (
            np.random.default_rng([self.seed, 1]).standard_normal(shape) @ vectors.T > 0
        )
        return (sign_bits << np.arange(n_bits)[:, None]).sum(axis=1)


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Link vectors with the same ``label`` whose float64 cosine similarity meets the threshold.

    A row is never linked if its label is null, or its ``embedding`` is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Returns
    one row per input row, including duplicates, with its ``vec_id``, ``n_links`` (links to other
    rows), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the
    row has that id). Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", vector)), 16, "0")
        for salt in (0, 1)
    )
    rows = embeddings.select(
        seniority("vec_id", F.lit(0)).alias("seniority"),
        F.when(is_valid, F.unhex(F.concat(*hash_parts))).alias("class_id"),
        F.struct("label", F.size(vector).alias("dimension")).alias("space"),
        F.col("embedding").alias("vector"),
    )

    with Workspace(embeddings.sparkSession) as workspace:
        classes = workspace.keep(
            rows.filter(F.col("class_id").isNotNull())
            .groupBy("class_id", "space", "vector")
            .agg(F.count("*").alias("copies"), F.min("seniority").alias("first"))
            .withColumn("inner_links", F.col("copies") - 1)
        )
        label_sizes = workspace.keep(
            classes.groupBy("space").agg(F.count("*").alias("label_size"))
        )
        cells = F.arrow_udf(search.place, "array<bigint>")("vector", "label_size")
        members = (
            lookup_join(classes, label_sizes, "space")
            .select("*", F.posexplode(cells).alias("table", "signs"))
            .withColumn("cell", F.struct("space", "table", "signs"))
            .select("cell", "class_id", "copies", "vector", "label_size", "table")
        )
        tile_fraction = F.lit(1 / search.tile_size)
        links = link_classes(
            workspace, workspace.keep(members), tile_fraction, search.compare
        )

        row_classes = workspace.keep(rows.select("seniority", "class_id"))
        return materialize(
            group_rows(workspace, row_classes, classes, links).select(
                F.col("seniority.id").alias("vec_id"),
                "n_links",
                F.col("first.id").alias("component_id"),
                (F.col("first") == F.col("seniority")).alias("kept"),
            )
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
