"""Vectorized graph searches that one task runs on its region, in batches of sources.

A region contains edge rows ``(src, dst, ...)`` and query rows, which have a ``source`` and a null
``src``. A cell is a (search, node) pair with the flat index ``search * nodes + node``, where nodes
are indexed in name order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target sizes: cells per search batch, and candidate labels or path nodes per chunk.
_CELLS = 2**22
_PIECE = 2**16
_UNREACHED = np.iinfo(np.int64).max


class _RegionSearch:
    """Find each cell's minimum label. Labels are integers that never decrease along an edge."""

    def __init__(self, rows: pa.Table, order: Sequence[str] = ()):
        self.asked = rows.filter(rows["src"].is_null())
        sort_keys = [(name, "ascending") for name in ("src", *order)]
        self.edges = rows.filter(rows["src"].is_valid()).sort_by(sort_keys)
        name_chunks = [*rows["source"].chunks, *rows["src"].chunks, *rows["dst"].chunks]
        self.names = pa.chunked_array(name_chunks).unique().drop_null().sort()
        self.size = len(self.names)
        self.src = self.numbers(self.edges["src"])
        self.shift = self.numbers(self.edges["dst"]) - self.src
        self.together = max(1, min(_CELLS // self.size, len(self.asked)))
        self.labels = np.full(self.together * self.size, _UNREACHED)

    def numbers(self, names: pa.ChunkedArray) -> np.ndarray:
        """Return the node index of each name, or -1 if it is not in the region."""
        return pc.index_in(names, self.names).fill_null(-1).to_numpy().astype(np.int64)

    def ways(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of the edges usable from ``nodes`` with these ``labels``."""
        raise NotImplementedError

    def across(self, labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Return the updated ``labels`` after traversing ``edges``."""
        raise NotImplementedError

    def offers(
        self, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(edge, target cell, candidate label)`` arrays for the edges leaving ``cells``.

        Candidates are computed from a snapshot of the labels taken when iteration starts.
        """
        labels = self.labels[cells]
        starts, ends = self.ways(cells % self.size, labels)
        for chunk in _chunk_slices(ends - starts):
            counts = ends[chunk] - starts[chunk]
            edges = np.repeat(ends[chunk] - counts.cumsum(), counts)
            edges += np.arange(len(edges))
            candidates = self.across(np.repeat(labels[chunk], counts), edges)
            yield edges, np.repeat(cells[chunk], counts) + self.shift[edges], candidates

    def searches(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Run searches in batches, yielding each batch's start index and sorted reached cells.

        The labels of those cells are valid only until the generator resumes.
        """
        for batch_start in range(0, len(nodes), self.together):
            batch = slice(batch_start, batch_start + self.together)
            frontier = np.arange(len(nodes[batch])) * self.size + nodes[batch]
            self.labels[frontier], visited = labels[batch], [frontier]
            while len(frontier):
                updated = []
                for _, cells, candidates in self.offers(frontier):
                    improved = np.flatnonzero(candidates < self.labels[cells])
                    updated.append(_sorted_unique(cells[improved]))
                    visited.append(updated[-1][self.labels[updated[-1]] == _UNREACHED])
                    np.minimum.at(self.labels, cells[improved], candidates[improved])
                frontier = (
                    updated[0]
                    if len(updated) == 1
                    else _sorted_unique(np.concatenate(updated))
                )
            reached = np.sort(np.concatenate(visited))
            yield batch_start, reached
            self.labels[reached] = _UNREACHED


class _DistanceSearch(_RegionSearch):
    """Shortest-distance search. Labels are float64 bit patterns, which sort like the distances."""

    def __init__(self, rows: pa.Table):
        super().__init__(rows, ["dst"])
        self.first = np.searchsorted(self.src, np.arange(self.size + 1))
        self.length = self.edges["length"].to_numpy()

    def ways(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.first[nodes], self.first[nodes + 1]

    def across(self, labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (labels.view(np.float64) + self.length[edges]).view(np.int64)

    def parents(self, cells: np.ndarray) -> np.ndarray:
        """Return the index in ``cells`` of each cell's predecessor, or -1 for a source."""
        src_cells, dst_cells = [], []
        for edges, targets, candidates in self.offers(cells):
            tight = np.flatnonzero(candidates == self.labels[targets])
            src_cells.append(targets[tight] - self.shift[edges[tight]])
            dst_cells.append(targets[tight])
        src, dst = (
            np.searchsorted(cells, np.concatenate(chunks))
            for chunks in (src_cells, dst_cells)
        )
        labels = self.labels[cells]
        unassigned = len(cells)
        min_parent_labels = labels.copy()
        np.minimum.at(min_parent_labels, dst, labels[src])
        same_distance = labels[src] == labels[dst]
        eligible = ~same_distance & (labels[src] == min_parent_labels[dst])
        parents = np.where(labels == 0, -1, unassigned)
        np.minimum.at(parents, dst[eligible], src[eligible])
        # Where edges are too short to change the floating-point sum, prefer the fewest hops.
        src, dst = src[same_distance], dst[same_distance]
        while (
            eligible := (parents[src] != unassigned) & (parents[dst] == unassigned)
        ).any():
            np.minimum.at(parents, dst[eligible], src[eligible])
        return parents


class _TimetableSearch(_RegionSearch):
    """Earliest-arrival search. Labels pack the day (high 32 bits) and leg count (low 32 bits)."""

    def __init__(self, rows: pa.Table, period_days: int):
        super().__init__(rows, ["period"])
        self.period_days = period_days
        self.keys = (self.src << 32) + self.edges["period"].to_numpy()
        self.days = self.edges["days"].to_numpy()
        self.later = self.edges["later"].fill_null(-1).to_numpy().astype(np.int64)

    def ways(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (nodes << 32) + (labels >> 32) // self.period_days
        return np.searchsorted(self.keys, keys), np.searchsorted(
            self.keys, keys, "right"
        )

    def across(self, labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
        current_day = labels >> 32
        day_mask = self.days[edges] >> (current_day % self.period_days)
        flight_day = np.where(
            day_mask == 0,
            self.later[edges],
            current_day + np.bitwise_count(~day_mask & (day_mask - 1)),
        )
        return np.where(
            flight_day < 0, _UNREACHED, (flight_day << 32) + (labels & 0xFFFFFFFF) + 1
        )


def shortest_trips(
    rows: pa.Table, columns: Sequence[str]
) -> Iterator[dict[str, pa.Array]]:
    """Yield the shortest ``distance`` from each ``source`` to each reachable ``node``.

    ``columns`` adds any of ``previous``, ``descendants`` and ``path`` to the output.
    """
    region = _DistanceSearch(rows)
    sources = region.numbers(region.asked["source"])
    for batch_start, cells in region.searches(sources, np.zeros_like(sources)):
        search_ids, node_ids = np.divmod(cells, region.size)
        trips = {
            "source": region.names.take(sources[batch_start + search_ids]),
            "node": region.names.take(node_ids),
            "distance": pa.array(region.labels[cells].view(np.float64)),
        }
        parents = region.parents(cells) if columns else None
        if "previous" in columns:
            trips["previous"] = trips["node"].take(pa.array(parents, mask=parents < 0))
        if "descendants" in columns:
            trips["descendants"] = pa.array(_count_descendants(parents))
        if "path" not in columns:
            yield trips
            continue
        for chunk, paths in _reconstruct_paths(
            parents, trips["node"], np.arange(len(cells))
        ):
            yield {
                **{name: values[chunk] for name, values in trips.items()},
                "path": paths,
            }


def asked_paths(rows: pa.Table) -> Iterator[dict[str, pa.Array]]:
    """Yield the shortest ``path`` for each ``(source, node)`` query, skipping unreachable pairs."""
    region = _DistanceSearch(rows)
    origins, targets = (
        region.numbers(region.asked[name]) for name in ("source", "node")
    )
    sources, search_ids = np.unique(origins[targets >= 0], return_inverse=True)
    query_keys = np.sort(search_ids * region.size + targets[targets >= 0])
    for batch_start, cells in region.searches(sources, np.zeros_like(sources)):
        pair_keys = cells + batch_start * region.size
        batch = slice(*np.searchsorted(query_keys, [pair_keys[0], pair_keys[-1] + 1]))
        if not len(matches := np.flatnonzero(np.isin(pair_keys, query_keys[batch]))):
            continue
        names = region.names.take(cells % region.size)
        for chunk, paths in _reconstruct_paths(region.parents(cells), names, matches):
            source_names = region.names.take(
                sources[pair_keys[matches[chunk]] // region.size]
            )
            yield {
                "source": source_names,
                "node": names.take(matches[chunk]),
                "path": paths,
            }


def node_sums(rows: pa.Table, stopovers: bool) -> Iterator[dict[str, pa.Array]]:
    """Yield the count, total distance and maximum distance of shortest paths from each ``node``.

    With ``stopovers``, ``paths`` counts the shortest paths passing through the node, each weighted
    by the ``weight`` of its source.
    """
    region = _DistanceSearch(rows)
    sources = region.numbers(region.asked["source"])
    weights = region.asked["weight"].to_numpy()
    reachable = np.zeros(region.size, np.int64)
    path_counts = np.zeros(region.size, weights.dtype)
    total_distance, max_distance = np.zeros((2, region.size))
    for batch_start, cells in region.searches(sources, np.zeros_like(sources)):
        search_ids, node_ids = np.divmod(cells, region.size)
        source_ids = sources[batch_start + search_ids]
        distances = region.labels[cells].view(np.float64)
        np.add.at(reachable, source_ids[node_ids != source_ids], 1)
        np.maximum.at(max_distance, source_ids, distances)
        with np.errstate(over="ignore"):
            np.add.at(total_distance, source_ids, distances)
        if stopovers:
            descendant_counts = _count_descendants(region.parents(cells)) * (
                node_ids != source_ids
            )
            np.add.at(
                path_counts,
                node_ids,
                descendant_counts * weights[batch_start + search_ids],
            )
    metrics = dict(
        reachable=reachable,
        total_distance=total_distance,
        farthest_distance=max_distance,
        paths=path_counts,
    )
    output_ids = np.flatnonzero(reachable + path_counts)
    yield {"node": region.names.take(output_ids)} | {
        name: pa.array(metrics[name][output_ids]) for name in metrics
    }


def edge_sums(rows: pa.Table) -> Iterator[dict[str, pa.Array]]:
    """Yield the number of shortest ``paths`` that use each edge.

    Edges leaving a source also get the shortest ``distance`` between their endpoints.
    """
    region = _DistanceSearch(rows)
    sources = region.numbers(region.asked["source"])
    edge_keys = region.src * region.size + region.src + region.shift
    path_counts = np.zeros_like(edge_keys)
    min_labels = np.full(len(edge_keys), _UNREACHED)
    for _, cells in region.searches(sources, np.zeros_like(sources)):
        node_ids = cells % region.size
        parents = region.parents(cells)
        has_parent = parents >= 0
        tree_edges = np.searchsorted(
            edge_keys,
            node_ids[parents[has_parent]] * region.size + node_ids[has_parent],
        )
        np.add.at(path_counts, tree_edges, _count_descendants(parents)[has_parent] + 1)
        for edges, targets, _ in region.offers(cells[~has_parent]):
            min_labels[edges] = region.labels[targets]
    output_ids = np.flatnonzero((path_counts > 0) | (min_labels != _UNREACHED))
    distances = pa.array(
        min_labels[output_ids].view(np.float64),
        mask=min_labels[output_ids] == _UNREACHED,
    )
    src, dst = map(region.names.take, np.divmod(edge_keys[output_ids], region.size))
    yield {
        "src": src,
        "dst": dst,
        "paths": pa.array(path_counts[output_ids]),
        "distance": distances,
    }


def earliest_labels(rows: pa.Table, period_days: int) -> Iterator[dict[str, pa.Array]]:
    """Yield the earliest-arrival ``label`` for each reachable ``(start, source, node)`` query."""
    region = _TimetableSearch(rows, period_days)
    queries = region.asked.sort_by([("source", "ascending"), ("start", "ascending")])
    search_keys = (region.numbers(queries["source"]) << 32) + queries[
        "start"
    ].to_numpy()
    search_keys, search_ids = np.unique(search_keys, return_inverse=True)
    node_ids = region.numbers(queries["node"])
    labels = np.full(len(queries), _UNREACHED)
    for batch_start, _ in region.searches(
        search_keys >> 32, (search_keys & 0xFFFFFFFF) << 32
    ):
        batch = slice(
            *np.searchsorted(search_ids, [batch_start, batch_start + region.together])
        )
        labels[batch] = region.labels[
            (search_ids[batch] - batch_start) * region.size + node_ids[batch]
        ]
    is_reachable = (node_ids >= 0) & (labels != _UNREACHED)
    results = queries.append_column("label", pa.array(labels)).filter(is_reachable)
    yield {
        name: results[name].combine_chunks()
        for name in ("start", "source", "node", "label")
    }


def _iter_ancestor_jumps(
    parents: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(indices, ancestors)`` for ancestors 1, 2, 4, ... levels up, by pointer jumping."""
    ancestors = parents.copy()
    indices = np.arange(len(parents))
    while len(indices := indices[ancestors[indices] >= 0]):
        yield indices, ancestors[indices]
        ancestors[indices] = ancestors[ancestors[indices]]


def _count_descendants(parents: np.ndarray) -> np.ndarray:
    subtree_sizes = np.ones_like(parents)
    for indices, ancestors in _iter_ancestor_jumps(parents):
        np.add.at(subtree_sizes, ancestors, subtree_sizes[indices])
    return subtree_sizes - 1


def _reconstruct_paths(
    parents: np.ndarray, names: pa.Array, targets: np.ndarray
) -> Iterator[tuple[slice, pa.Array]]:
    path_sizes = np.ones_like(parents)
    for indices, ancestors in _iter_ancestor_jumps(parents):
        path_sizes[indices] += path_sizes[ancestors]
    path_sizes = path_sizes[targets]
    for chunk in _chunk_slices(path_sizes):
        offsets = np.concatenate([[0], path_sizes[chunk].cumsum()])
        path_nodes = np.empty(offsets[-1], np.int64)
        indices = targets[chunk]
        write_positions = offsets[1:] - 1
        while len(indices):
            path_nodes[write_positions] = indices
            has_parent = parents[indices] >= 0
            indices = parents[indices[has_parent]]
            write_positions = write_positions[has_parent] - 1
        yield chunk, pa.ListArray.from_arrays(
            offsets.astype(np.int32), names.take(path_nodes)
        )


def _chunk_slices(sizes: np.ndarray) -> list[slice]:
    """Return consecutive slices whose ``sizes`` each sum to approximately ``_PIECE``."""
    cumulative_sizes = sizes.cumsum()
    split_points = np.searchsorted(
        cumulative_sizes, np.arange(_PIECE, cumulative_sizes[-1], _PIECE)
    ).tolist()
    return [
        slice(*bounds) for bounds in pairwise(sorted({0, *split_points, len(sizes)}))
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
