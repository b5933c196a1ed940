"""Exact verification of Jaccard join candidates within a tile of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from gondola.llm.segments import PigeonholeScheme

LINKS_SCHEMA = "node long, parent long, links long"
MAX_MATRIX_CELLS = 2_000_000


def verify_tile(scheme: PigeonholeScheme, anchor: int, tile: pa.Table) -> pa.Table:
    """Compare the probe sets in the tile's row with the indexed sets in its column.

    Returns one row per matched set rather than per pair, with the minimum set id in its connected
    component and the number of documents it matches, both within this tile. To avoid double
    counting, a pair is only considered from its larger set and under its first shared anchor.
    """
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    shingles = [np.frombuffer(raw, np.uint64) for raw in tile["shingles"].to_pylist()]

    def select_side(
        anchors_col: str, flag_col: str
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        anchors = tile[anchors_col].to_pylist()
        side_indices = np.flatnonzero(tile[flag_col].to_numpy())
        indices = [i for i in side_indices if anchor in anchors[i]]
        prior_anchors = [
            [other for other in anchors[i] if other < anchor] for i in indices
        ]
        return np.array(indices, np.intp), [
            np.array(values, np.int64) for values in prior_anchors
        ]

    left, left_prior = select_side("probes", "in_row")
    right, right_prior = select_side("listed", "in_column")
    rank = np.argsort(np.lexsort((ids, sizes)))
    is_match = (rank[left, None] > rank[right]) & (
        compute_intersection_sizes(left_prior, right_prior) == 0
    )
    if is_match.any():
        overlaps = compute_intersection_sizes(
            [shingles[i] for i in left], [shingles[i] for i in right]
        )
        is_match &= scheme.are_similar(overlaps, sizes[left, None] + sizes[right])
    rows, columns = np.nonzero(is_match)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    has_links = link_counts > 0
    parents = _min_connected_ids(ids, src, dst)
    return pa.table(
        {
            "node": ids[has_links],
            "parent": parents[has_links],
            "links": link_counts[has_links],
        }
    )


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of two lists of sets via incidence matrix products."""
    sets = [*left, *right]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not any(map(len, left)) or not any(map(len, right)):
        return overlaps
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    columns = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    step = max(MAX_MATRIX_CELLS // len(sets), 1)
    for first_col in range(0, columns[-1] + 1, step):
        start, stop = columns.searchsorted([first_col, first_col + step])
        incidence = np.zeros((len(sets), columns[stop - 1] - first_col + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop] - first_col] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _min_connected_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component. Edges must be given in both directions."""
    min_ids = ids.copy()
    while (min_ids[dst] < min_ids[src]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
    return min_ids
