"""An approximate nearest neighbour graph index over one shard's vectors, built and searched within a task.

Points are inserted in batches. The nodes expanded by a greedy search for a new point become its candidate
neighbours, and robust pruning drops those already covered by a closer neighbour (Subramanya et al.,
"DiskANN", 2019). Searches are vectorized across the batch, so each step takes only a few NumPy calls.

Edges are stored as an adjacency list matrix with one row per node. ``len(points)`` is the sentinel for
"no edge" and has its own row.
"""

import math
from dataclasses import dataclass

import numpy as np

from ratioquant.llm.arrays import segment_indices, find_runs

_MAX_BATCH, _BATCH_COMPONENTS = 256, 1 << 15
_BATCH_NEIGHBOURS = 8

# A beam is a sorted row of packed keys. From high to low bits: squared distance, node ID, expanded flag.
_EMPTY_KEY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each node keeps up to ``degree`` edges. A candidate is pruned if it is at least ``relaxation``
    times closer to an already selected neighbour than to the node.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2
    seed: int = 0


@dataclass(frozen=True, eq=False)
class ProximityGraph:
    """A directed graph over ``points`` in which every point is reachable from one of the ``entries``."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return, per query, the ``width`` nearest nodes found and all expanded nodes."""
        sentinel = len(self.points)
        beams = np.full((len(queries), width), _EMPTY_KEY)
        unvisited = np.tile(np.arange(sentinel + 1) < sentinel, len(queries))
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        path = []
        while len(active):
            flat_idx = candidates + active[:, None] * (sentinel + 1)
            new_idx = np.flatnonzero(unvisited.take(flat_idx))
            unvisited[flat_idx.take(new_idx)] = False
            query_idx = active.take(new_idx // candidates.shape[1])
            nodes = candidates.take(new_idx).astype(np.int64)
            distances = _squared_distances(self.points, nodes, queries, query_idx)
            _merge_into_beams(
                beams,
                query_idx,
                distances.view(np.int32).astype(np.int64) << 32 | nodes << 1,
            )

            best = (beams.astype(np.uint8) & 1).argmin(axis=1)
            active = active[beams[active, best[active]] & 1 == 0]
            beams[active, best[active]] |= 1
            path.append(np.full(len(queries), sentinel))
            path[-1][active] = beams[active, best[active]] >> 1 & _NODE_MASK
            candidates = self.edges.take(path[-1][active], axis=0)
        return np.minimum(beams >> 1 & _NODE_MASK, sentinel), np.column_stack(path)


def build_graph(
    points: np.ndarray, rule: GraphConfig = GraphConfig()
) -> ProximityGraph:
    """Build a proximity graph over distinct ``float32`` points.

    During construction, a node may grow to 1.5 times the maximum degree before it is pruned again.
    """
    rng = np.random.default_rng(rule.seed)
    entries = _select_entry_points(points, rng)
    graph = ProximityGraph(
        points,
        np.full((len(points) + 1, rule.degree * 3 // 2), len(points), np.int32),
        entries,
    )
    order = np.concatenate(
        [entries, rng.permutation(np.setdiff1d(np.arange(len(points)), entries))]
    )
    num_inserted = 0
    while num_inserted < len(order):
        batch = order[
            num_inserted : num_inserted
            + min(max(num_inserted // 2, len(entries)), get_batch_size(points))
        ]
        expanded = graph.search(points[batch], rule.build_beam)[1]
        candidates = np.hstack(
            [expanded, graph.edges[batch], batch[_find_batch_neighbours(points[batch])]]
        )
        candidates = _unique_per_row(candidates, len(points))
        _prune_edges(
            graph, batch, candidates[:, (candidates < len(points)).any(axis=0)], rule
        )
        _add_reverse_edges(graph, batch, rule)
        num_inserted += len(batch)

    nodes_to_prune = np.flatnonzero(
        (graph.edges[:, rule.degree :] < len(points)).any(axis=1)
    )
    _prune_edges(graph, nodes_to_prune, graph.edges[nodes_to_prune], rule)
    edges = np.ascontiguousarray(graph.edges[:, : rule.degree])
    return ProximityGraph(points, edges, _ensure_reachability(edges, entries))


def get_batch_size(points: np.ndarray) -> int:
    """Return the number of nodes or queries per batch, scaled down with dimensionality to bound memory use."""
    return min(max(_BATCH_COMPONENTS // points.shape[1], 1), _MAX_BATCH)


def _merge_into_beams(
    beams: np.ndarray, query_idx: np.ndarray, keys: np.ndarray
) -> None:
    """Merge keys, ordered by query, into the beams in place.

    Most keys rank below the last entry of their beam, so they are filtered out before sorting.
    """
    better_idx = np.flatnonzero(keys < beams[:, -1].take(query_idx))
    starts, counts = find_runs(query_idx[better_idx])
    changed_rows = query_idx[better_idx[starts]]
    width = beams.shape[1]
    merged = np.full((len(changed_rows), width + counts.max(initial=0)), _EMPTY_KEY)
    merged[:, :width] = beams.take(changed_rows, axis=0)
    merged[:, width:][segment_indices(counts)] = keys[better_idx]
    merged.sort(kind="stable")
    beams[changed_rows] = merged[:, :width]


def _squared_distances(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
) -> np.ndarray:
    """Compute the squared distance from each node to its query, in chunks that fit in the CPU cache."""
    distances = np.empty(len(nodes), np.float32)
    chunk_size = max(_BATCH_COMPONENTS // points.shape[1], 1)
    for start in range(0, len(nodes), chunk_size):
        diffs = points.take(nodes[start : start + chunk_size], axis=0)
        diffs -= queries.take(query_idx[start : start + chunk_size], axis=0)
        distances[start : start + chunk_size] = _squared_norms(diffs)
    return distances


def _find_batch_neighbours(points: np.ndarray) -> np.ndarray:
    """Find nearest neighbours within a batch by brute force, since graph search cannot reach its points yet."""
    centred = points - points.mean(axis=0)
    return np.argsort(_squared_norms(centred) - 2 * (centred @ centred.T))[
        :, :_BATCH_NEIGHBOURS
    ]


def _prune_edges(
    graph: ProximityGraph, nodes: np.ndarray, candidates: np.ndarray, rule: GraphConfig
) -> None:
    """Replace the edges of ``nodes`` using robust pruning.

    Candidates are selected nearest first, using the strict criterion and then the relaxed one.
    """
    sentinel = len(graph.points)
    batch_size = get_batch_size(graph.points)
    for start in range(0, len(nodes), batch_size):
        batch = nodes[start : start + batch_size]
        batch_candidates = candidates[start : start + batch_size]
        diffs = graph.points.take(batch_candidates, axis=0, mode="clip")
        diffs -= graph.points[batch, None]
        sq_norms = _squared_norms(diffs)
        dots = diffs @ diffs.transpose(0, 2, 1)
        rows = np.arange(len(batch))
        dist_to_node = np.where(
            (batch_candidates == sentinel) | (batch_candidates == batch[:, None]),
            np.inf,
            sq_norms,
        )
        dist_to_selected = np.full(batch_candidates.shape, np.inf, np.float32)
        graph.edges[batch] = sentinel
        for edge_idx in range(rule.degree):
            eligible = dist_to_selected > dist_to_node
            eligible |= ~eligible.any(axis=1, keepdims=True) & (
                dist_to_selected * rule.relaxation**2 > dist_to_node
            )
            best = np.where(eligible, dist_to_node, np.inf).argmin(axis=1)
            graph.edges[batch, edge_idx] = np.where(
                eligible[rows, best], batch_candidates[rows, best], sentinel
            )
            np.minimum(
                dist_to_selected,
                sq_norms[rows, best, None] + sq_norms - 2 * dots[rows, best],
                out=dist_to_selected,
            )
            dist_to_node[rows, best] = np.inf


def _add_reverse_edges(
    graph: ProximityGraph, batch: np.ndarray, rule: GraphConfig
) -> None:
    """Add an edge back to each new node from its out-neighbours, pruning any adjacency list that overflows."""
    sentinel = len(graph.points)
    width = graph.edges.shape[1]
    row, column = np.nonzero(graph.edges[batch] < sentinel)
    neighbours = graph.edges[batch[row], column]
    order = np.argsort(neighbours, kind="stable")
    starts, counts = find_runs(neighbours[order])
    nodes = neighbours[order[starts]]
    incoming = np.full((len(starts), counts.max(initial=0)), sentinel, np.int32)
    incoming[segment_indices(counts)] = batch[row[order]]

    merged = _unique_per_row(np.hstack([graph.edges[nodes], incoming]), sentinel)
    degrees = (merged < sentinel).sum(axis=1)
    graph.edges[nodes] = merged[:, :width]
    _prune_edges(
        graph,
        nodes[degrees > width],
        merged[degrees > width, : degrees.max(initial=0)],
        rule,
    )


def _unique_per_row(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort and deduplicate each row, padding on the right with ``sentinel``."""
    nodes = np.sort(nodes)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = sentinel
    return np.sort(nodes)


def _select_entry_points(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Select the point nearest the centroid, then sample more by k-means++ seeding to cover every cluster."""
    entries = [int(_squared_norms(points - points.mean(axis=0)).argmin())]
    min_sq_dists = _squared_norms(points - points[entries[0]]).astype(np.float64)
    while len(entries) < math.isqrt(len(points)) and min_sq_dists.any():
        entries.append(
            int(rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum()))
        )
        min_sq_dists = np.minimum(
            min_sq_dists, _squared_norms(points - points[entries[-1]])
        )
    return np.array(entries)


def _ensure_reachability(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the entry points, extended with one for each part of the graph that is otherwise unreachable."""
    visited = np.arange(len(edges)) == len(edges) - 1
    frontier, entries = entries, list(entries)
    while True:
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier][~visited[edges[frontier]]])
        if visited.all():
            return np.array(entries)
        entries.append(visited.argmin())
        frontier = entries[-1:]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
