"""Arrow UDFs for ring simplification and ring assembly, which are inherently sequential.

The functions are pickled by value, so the package does not need to be installed on the executors.
"""

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from careroll.functions.geometry import RINGS_TYPE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_RING_VERTICES = 4


def simplified_vertex_indices(ring: Column, tolerance: float) -> Column:
    """Return the zero-based indices of the vertices retained by Douglas-Peucker simplification.

    The ring must be closed and non-empty. A ring that would collapse is split further until it has
    ``MIN_RING_VERTICES`` vertices.
    """

    @F.arrow_udf("array<int>")
    def simplify(rings: pa.Array) -> pa.Array:
        sizes = rings.value_lengths().to_numpy()
        x, y = (values.to_numpy() for values in rings.flatten().flatten())
        starts = np.cumsum(sizes) - sizes
        retained_indices = np.flatnonzero(
            _douglas_peucker_mask(x + 1j * y, starts, sizes, tolerance)
        )
        offsets = np.searchsorted(retained_indices, np.append(starts, len(x))).astype(
            np.int32
        )
        local_indices = retained_indices - np.repeat(starts, np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, local_indices.astype(np.int32))

    return simplify(ring)


def _douglas_peucker_mask(
    points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to retain, vectorized over all pending spans in the batch."""
    keep_mask = np.zeros(len(points), dtype=bool)
    first = starts
    last = starts + sizes - 1
    ring_ids = np.arange(len(sizes))
    keep_mask[first] = keep_mask[last] = True
    retained_counts = np.minimum(sizes, 2)
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        ring_ids = ring_ids[has_interior]
        farthest, distances = _find_farthest_points(points, first, last)
        split_mask = distances > tolerance
        # A ring with too few vertices has at most two spans. Split the one with the larger
        # deviation even if it is within tolerance.
        needs_vertices = retained_counts[ring_ids] < MIN_RING_VERTICES
        by_distance = np.flatnonzero(needs_vertices)[
            np.argsort(-distances[needs_vertices], kind="stable")
        ]
        split_mask[
            by_distance[np.unique(ring_ids[by_distance], return_index=True)[1]]
        ] = True
        keep_mask[farthest[split_mask]] = True
        np.add.at(retained_counts, ring_ids[split_mask], 1)
        retry_mask = needs_vertices & ~split_mask
        first = np.concatenate(
            [first[split_mask], farthest[split_mask], first[retry_mask]]
        )
        last = np.concatenate(
            [farthest[split_mask], last[split_mask], last[retry_mask]]
        )
        ring_ids = np.concatenate(
            [ring_ids[split_mask], ring_ids[split_mask], ring_ids[retry_mask]]
        )
    return keep_mask


def _find_farthest_points(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior point farthest from each span's chord."""
    counts = last - first - 1
    offsets = np.cumsum(counts) - counts
    span_ids = np.repeat(np.arange(len(counts)), counts)
    interior = np.arange(len(span_ids)) + (first + 1 - offsets)[span_ids]
    segment = (points[last] - points[first])[span_ids]
    delta = points[interior] - points[first][span_ids]
    squared_length = np.abs(segment) ** 2
    projection = (delta * segment.conj()).real / np.where(
        squared_length > 0, squared_length, 1
    )
    distances = np.nan_to_num(
        np.abs(delta - np.clip(projection, 0, 1) * segment), nan=np.inf
    )
    max_distances = np.maximum.reduceat(distances, offsets)
    farthest = np.minimum.reduceat(
        np.where(distances == max_distances[span_ids], interior, len(points)), offsets
    )
    return farthest, max_distances


def assemble_rings(edges: Column) -> Column:
    """Assemble a shape's ``struct<start, end>`` edges into closed rings.

    Each vertex must have equal in-degree and out-degree. Rings that share a vertex stay separate.
    """

    @F.arrow_udf(RINGS_TYPE)
    def assemble(shapes: pa.Array) -> pa.Array:
        vertex_type = pa.struct([("x", pa.float64()), ("y", pa.float64())])
        rings = [_walk_edges(shape.as_py()) for shape in shapes]
        return pa.array(rings, pa.list_(pa.list_(vertex_type)))

    return assemble(edges)


def _walk_edges(edges: list[dict]) -> list[list[tuple]]:
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[edge["start"]["x"], edge["start"]["y"]].append(
            (edge["end"]["x"], edge["end"]["y"])
        )
    rings = []
    for origin in list(adjacency):
        path, index_by_vertex = [origin], {origin: 0}
        while adjacency[path[-1]]:
            vertex = adjacency[path[-1]].pop()
            if vertex in index_by_vertex:
                rings.append([*path[index_by_vertex[vertex] :], vertex])
                while path[-1] != vertex:
                    del index_by_vertex[path.pop()]
            else:
                index_by_vertex[vertex] = len(path)
                path.append(vertex)
    return rings
