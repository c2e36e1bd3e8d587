"""Brute-force reference implementations of the graph algorithms, following their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations, pairwise
from math import inf

from tests.support import Edges


def nodes_of(edges: Iterable[tuple]) -> set:
    return {node for edge in edges for node in edge}


def build_successors(edges: Iterable[tuple]) -> dict[str, set]:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    return successors


def min_hop_counts(successors: dict[str, set], source: str) -> dict[str, int]:
    hops, frontier, depth = {}, {source}, 0
    while frontier:
        hops.update(dict.fromkeys(frontier, depth))
        frontier = {dst for src in frontier for dst in successors[src]} - hops.keys()
        depth += 1
    return hops


def all_shortest_paths(edges: Edges) -> dict[tuple[str, str], tuple[float, list[str]]]:
    """Return the distance and one shortest path for every reachable (source, target) pair."""
    successors, result = build_successors(edges), {}
    for source in nodes_of(edges):
        distance, changed = {source: 0.0}, {source}
        while changed:
            candidates = [
                (distance[u] + edges[u, v], v) for u in changed for v in successors[u]
            ]
            improved = [
                entry for entry in candidates if entry[0] < distance.get(entry[1], inf)
            ]
            changed = {node: total for total, node in sorted(improved, reverse=True)}
            distance.update(changed)
        paths = {source: [source]}
        for u in sorted(distance, key=lambda node: (distance[node], node)):
            for v in successors[u]:
                if distance[u] + edges[u, v] == distance[v]:
                    paths.setdefault(v, [*paths[u], v])
        result.update(
            {(source, node): (distance[node], paths[node]) for node in distance}
        )
    return result


def paths_through(paths: dict) -> Counter:
    return Counter(node for _, path in paths.values() for node in path[1:-1])


def closeness(paths: dict) -> dict[str, float]:
    distances = defaultdict(list)
    for (source, _), (distance, _) in paths.items():
        distances[source].append(distance)
    return {
        node: (len(lengths) - 1) / (sum(lengths) or 1)
        for node, lengths in distances.items()
    }


def weak_components(edges: Iterable[tuple]) -> dict[str, str]:
    """Map each node to the smallest airport code in its weakly connected component."""
    neighbours = build_successors(
        pair for src, dst in edges for pair in ((src, dst), (dst, src))
    )
    labels = {}
    for node in sorted(neighbours):
        if node not in labels:
            labels.update(dict.fromkeys(min_hop_counts(neighbours, node), node))
    return labels


def strong_components(edges: Edges) -> dict[str, str]:
    successors = build_successors(edges)
    reachable = {node: min_hop_counts(successors, node) for node in nodes_of(edges)}
    return {u: min(v for v in reachable[u] if u in reachable[v]) for u in reachable}


def minimum_cut(capacities: Edges, source: str, sink: str) -> tuple[int, set[str]]:
    """Return the minimum cut value and its smallest source side, using Edmonds-Karp."""
    residual, max_flow = Counter(capacities), 0
    while sink in (hops := min_hop_counts(build_successors(+residual), source)):
        path = [sink]
        while path[0] != source:
            path.insert(0, min((u for u in hops if residual[u, path[0]]), key=hops.get))
        bottleneck = min(residual[edge] for edge in pairwise(path))
        residual.subtract(dict.fromkeys(pairwise(path), bottleneck))
        residual.update(dict.fromkeys(pairwise(reversed(path)), bottleneck))
        max_flow += bottleneck
    return max_flow, set(hops)


def build_neighbours(edges: Iterable[tuple]) -> dict[str, set]:
    return build_successors(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )


def critical_airports(edges: Iterable[tuple]) -> list[tuple]:
    """Find articulation points by removing each airport and counting the resulting components."""
    neighbours, result = build_neighbours(edges), []
    for airport in [node for node in neighbours if len(neighbours[node]) > 1]:
        pruned_graph, subcomponents = {**neighbours, airport: set()}, []
        for start in neighbours[airport]:
            if not any(start in subcomponent for subcomponent in subcomponents):
                subcomponents.append(
                    min_hop_counts(pruned_graph, start).keys() - {airport}
                )
        component = {airport}.union(*subcomponents)
        sizes = sorted(map(len, subcomponents))
        if len(subcomponents) > 1:
            result.append(
                (
                    airport,
                    min(component),
                    len(component),
                    len(subcomponents),
                    sum(sizes[:-1]),
                )
            )
    return result


def critical_links(edges: Iterable[tuple]) -> list[tuple]:
    """Find bridges by removing each edge that is not in a triangle and checking reachability."""
    neighbours, result = build_neighbours(edges), []
    for a, b in [(a, b) for a in neighbours for b in neighbours[a] if a < b]:
        if not neighbours[a] & neighbours[b]:
            side = min_hop_counts({**neighbours, a: neighbours[a] - {b}}, a)
            if b not in side:
                component = min_hop_counts(neighbours, a)
                result.append(
                    (
                        a,
                        b,
                        min(component),
                        len(component),
                        min(len(side), len(component) - len(side)),
                    )
                )
    return result


def minimum_spanning_forest(lengths: Edges) -> list[tuple]:
    """Compute a minimum spanning forest with Kruskal's algorithm."""
    sorted_edges = sorted((length, *sorted(edge)) for edge, length in lengths.items())
    labels, forest = weak_components(lengths), []
    components = {node: {node} for node in labels}
    for length, a, b in sorted_edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            forest.append((a, b, length, labels[a]))
            large |= small
            components.update(dict.fromkeys(small, large))
    return forest


def triangles(edges: Iterable[tuple]) -> list[tuple]:
    neighbours, result = build_neighbours(edges), []
    for airport, adjacent in neighbours.items():
        linked = [b in neighbours[a] for a, b in combinations(adjacent, 2)]
        result.append(
            (airport, len(adjacent), sum(linked), sum(linked) / max(1, len(linked)))
        )
    return result


def k_core_decomposition(edges: Iterable[tuple]) -> list[tuple]:
    """Compute core numbers by repeatedly removing nodes of degree below k, for increasing k."""
    neighbours, core_stats, k = build_neighbours(edges), {}, 0
    core = set(neighbours)
    while core:
        k += 1
        while low_degree_nodes := {
            node for node in core if len(neighbours[node] & core) < k
        }:
            core -= low_degree_nodes
        core_stats.update(dict.fromkeys(core, (k, len(core))))
    return [
        (node, len(adjacent), *core_stats[node])
        for node, adjacent in neighbours.items()
    ]


def earliest_arrivals(
    flights: Iterable[tuple], requests: Iterable[tuple]
) -> list[tuple]:
    """Find earliest arrivals by scanning dates in order, tracking the fewest legs per airport."""
    timetable = defaultdict(set)
    for _, src, dst, origin, destination, _, day, _ in flights:
        if None not in (src, dst, day) and src != dst:
            timetable[day].add((src, dst, origin, destination))

    def find_arrival(start_date, from_city, to_city):
        min_legs = defaultdict(lambda: inf)
        for day in sorted(day for day in timetable if day >= start_date):
            min_arrival_legs, changed = inf, True
            while changed:
                changed = False
                for src, dst, origin, destination in timetable[day]:
                    leg_count = 1 if origin == from_city else min_legs[src] + 1
                    if leg_count < min_legs[dst]:
                        min_legs[dst], changed = leg_count, True
                    if destination == to_city:
                        min_arrival_legs = min(min_arrival_legs, leg_count)
            if min_arrival_legs < inf:
                return day, (day - start_date).days, min_arrival_legs

    return [
        (request_id, *(None not in query and find_arrival(*query) or [None] * 3))
        for request_id, *query in requests
    ]


def k_shortest_path_lengths(
    lengths: Edges, source: str, target: str, k: int
) -> list[float]:
    """Return the lengths of the ``k`` shortest simple paths, using best-first search.

    Each partial path is prioritised by the length of its shortest completion.
    """
    successors = build_successors(lengths)
    predecessors = build_successors((b, a) for a, b in lengths)
    queue, result = [(0, 0.0, (source,))], []
    while queue and len(result) < k:
        _, path_length, path = heappop(queue)
        if path[-1] == target:
            result.append(path_length)
            continue
        distance_to_target, heap = {}, [(0.0, target)]
        while heap:
            distance, node = heappop(heap)
            if node not in distance_to_target and node not in path:
                distance_to_target[node] = distance
                for predecessor in predecessors[node] - distance_to_target.keys():
                    heappush(heap, (distance + lengths[predecessor, node], predecessor))
        for node in successors[path[-1]] & distance_to_target.keys():
            new_length = path_length + lengths[path[-1], node]
            heappush(
                queue,
                (new_length + distance_to_target[node], new_length, (*path, node)),
            )
    return result


def modularity(edges: set[tuple], community: dict) -> float:
    """Compute the communities' modularity. ``edges`` must contain each undirected edge once."""
    internal_count = sum(community[a] == community[b] for a, b in edges)
    volumes = Counter(community[node] for edge in edges for node in edge)
    return internal_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def louvain(edges: set[tuple]) -> dict:
    """Detect communities with the sequential Louvain method."""
    community = {node: node for node in nodes_of(edges)}
    while True:
        weights = defaultdict(Counter)
        for a, b in sorted(edges):
            weights[community[a]][community[b]] += 1
            weights[community[b]][community[a]] += 1
        new_labels = _run_local_moving(weights, 2 * len(edges))
        if len(set(new_labels.values())) == len(new_labels):
            return community
        community = {node: new_labels[label] for node, label in community.items()}


def _run_local_moving(weights: dict[str, Counter], total_volume: int) -> dict:
    community = {node: node for node in weights}
    volume = {node: edge_weights.total() for node, edge_weights in weights.items()}
    moved = True
    while moved:
        moved = False
        for node, edge_weights in weights.items():
            strength, candidates = edge_weights.total(), Counter({community[node]: 0})
            volume[community[node]] -= strength
            for neighbour, weight in edge_weights.items():
                candidates[community[neighbour]] += weight * (neighbour != node)
            best = max(
                candidates,
                key=lambda c: candidates[c] * total_volume - strength * volume[c],
            )
            moved |= best != community[node]
            community[node] = best
            volume[best] += strength
    return community
