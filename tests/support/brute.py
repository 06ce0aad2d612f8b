"""Single-machine reference implementations of the graph algorithms, used to verify results."""

import heapq
from collections import Counter, defaultdict, deque
from graphlib import CycleError, TopologicalSorter

import numpy as np


def outgoing_edges(edges):
    """Build an adjacency list mapping each source to ``(dst, weight)`` pairs. Unweighted edges get weight 1."""
    adjacency = defaultdict(list)
    for src, dst, *weight in edges:
        adjacency[src].append((dst, weight[0] if weight else 1))
    return adjacency


def reverse_edges(edges):
    return [(dst, src, *rest) for src, dst, *rest in edges]


def ends(edges):
    return {endpoint for edge in edges for endpoint in edge[:2]}


def neighbours(edges):
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def hops_from(adjacency, source):
    hops, queue = {source: 0}, deque([source])
    while queue:
        vertex = queue.popleft()
        for neighbour, _ in adjacency[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def dijkstra(edges, source):
    """Return the shortest path's ``(cost, hops, pred)`` for each reachable vertex, in the order visited."""
    adjacency = outgoing_edges(edges)
    shortest = {}
    heap = [(0, 0, None, source)]
    while heap:
        cost, hops, pred, vertex = heapq.heappop(heap)
        if vertex not in shortest:
            shortest[vertex] = (cost, hops, pred)
            for neighbour, weight in adjacency[vertex]:
                if neighbour not in shortest:
                    heapq.heappush(heap, (cost + weight, hops + 1, vertex, neighbour))
    return shortest


def costs(edges, source):
    return {vertex: cost for vertex, (cost, _, _) in dijkstra(edges, source).items()}


def bellman_ford(edges, sources):
    """Like ``dijkstra``, but allow negative weights. Return None if a negative cycle is reachable."""
    shortest = dict.fromkeys(sources, (0, 0, None))
    for _ in range(len(ends(edges)) + 2):
        previous = dict(shortest)
        for src, dst, weight in edges:
            if src in shortest:
                candidate = (shortest[src][0] + weight, shortest[src][1] + 1, src)
                shortest[dst] = min(shortest.get(dst, candidate), candidate)
        if shortest == previous:
            return shortest
        if _has_predecessor_cycle(shortest):
            break
    return None


def _has_predecessor_cycle(shortest):
    try:
        TopologicalSorter(
            {vertex: [pred] for vertex, (_, _, pred) in shortest.items()}
        ).prepare()
    except CycleError:
        return True
    return False


def shortest_path_predecessors(edges, shortest):
    """Return each vertex's immediate predecessors on all paths tied for the best ``(cost, hops)``."""
    predecessors = defaultdict(set)
    for src, dst, weight in edges:
        if (
            src in shortest
            and (shortest[src][0] + weight, shortest[src][1] + 1) == shortest[dst][:2]
        ):
            predecessors[dst].add(src)
    return predecessors


def spread_max(values, edges):
    """Propagate the maximum value along edges and return ``(value, origin, hops)`` for each vertex reached."""
    adjacency, result = outgoing_edges(edges), {}
    heap = sorted(
        (-value, 0, vertex, vertex)
        for vertex, value in values.items()
        if value is not None
    )
    while heap:
        negated_value, hops, origin, vertex = heapq.heappop(heap)
        if vertex not in result:
            result[vertex] = (-negated_value, origin, hops)
            for neighbour, _ in adjacency[vertex]:
                heapq.heappush(heap, (negated_value, hops + 1, origin, neighbour))
    return result


def components(vertices, edges):
    """Map each vertex to the minimum id and size of its connected component."""
    adjacency = outgoing_edges([*edges, *reverse_edges(edges)])
    result = {}
    for vertex in sorted(vertices):
        if vertex not in result:
            members = hops_from(adjacency, vertex)
            result |= dict.fromkeys(members, (vertex, len(members)))
    return result


def strong_components(vertices, edges):
    """Map each vertex to the minimum id and size of its strongly connected component (Kosaraju's algorithm)."""

    def dfs_postorder(adjacency, start, seen):
        order, stack = [], [(start, False)]
        while stack:
            vertex, finished = stack.pop()
            if finished:
                order.append(vertex)
            elif vertex not in seen:
                seen.add(vertex)
                stack += [
                    (vertex, True),
                    *((neighbour, False) for neighbour, _ in adjacency[vertex]),
                ]
        return order

    outgoing = outgoing_edges(edges)
    incoming = outgoing_edges(reverse_edges(edges))
    visited = set()
    assigned = set()
    result = {}
    for vertex in reversed(
        [node for start in vertices for node in dfs_postorder(outgoing, start, visited)]
    ):
        if members := dfs_postorder(incoming, vertex, assigned):
            result |= dict.fromkeys(members, (min(members), len(members)))
    return result


def negative_cycles(edges):
    """Return ``(min id, size, negative edge count, has negative cycle)`` for each SCC with a negative edge."""
    component_by_vertex = strong_components(ends(edges), edges)
    edges_by_component = defaultdict(list)
    result = []
    for src, dst, weight in edges:
        if component_by_vertex[src] == component_by_vertex[dst]:
            edges_by_component[component_by_vertex[src]].append((src, dst, weight))
    for component, internal_edges in edges_by_component.items():
        if negative_count := sum(weight < 0 for _, _, weight in internal_edges):
            result.append(
                (
                    *component,
                    negative_count,
                    bellman_ford(internal_edges, ends(internal_edges)) is None,
                )
            )
    return result


def spanning_forest(edges):
    """Compute a minimum spanning forest using Kruskal's algorithm."""
    trees = {vertex: {vertex} for vertex in ends(edges)}
    forest = []
    for weight, low, high in sorted(
        (weight, *sorted(pair)) for *pair, weight in edges if weight is not None
    ):
        smaller, larger = sorted([trees[low], trees[high]], key=len)
        if smaller is not larger:
            forest.append((low, high, weight))
            larger |= smaller
            trees |= dict.fromkeys(smaller, larger)
    return forest


def bridges(edges):
    """Return ``(low, high, low side size, high side size)`` for each edge whose removal disconnects its endpoints."""
    adjacency, result = neighbours(edges), []

    def reachable_without_edge(start, target):
        visited = {start} | adjacency[start] - {target}
        queue = deque(visited - {start})
        while queue and target not in visited:
            discovered = adjacency[queue.popleft()] - visited
            visited |= discovered
            queue.extend(discovered)
        return visited

    for low, high in {
        (min(edge[:2]), max(edge[:2])) for edge in edges if edge[0] != edge[1]
    }:
        if high not in (low_side := reachable_without_edge(low, high)):
            result.append(
                (low, high, len(low_side), len(reachable_without_edge(high, low)))
            )
    return result


def rescaled(scores):
    total = sum(scores.values())
    return {
        vertex: score * len(scores) / total if total else 0.0
        for vertex, score in scores.items()
    }


def pagerank(vertices, edges, iterations=10, reset=0.15, anchors=None):
    """Compute PageRank by power iteration, then normalise the scores to sum to the vertex count."""
    index = {vertex: position for position, vertex in enumerate(vertices)}
    indexed_edges = [
        (index[src], index[dst], *(weight or [1])) for src, dst, *weight in edges
    ]
    src, dst, weight = np.array(indexed_edges, dtype=int).reshape(-1, 3).T
    transition_probs = weight / np.bincount(src, weight)[src]
    ranks = initial_ranks = np.array(
        [float(anchors is None or vertex in anchors) for vertex in index]
    )
    for _ in range(iterations):
        ranks = reset * initial_ranks + (1 - reset) * np.bincount(
            dst, ranks[src] * transition_probs, len(index)
        )
    return rescaled(dict(zip(index, ranks.tolist())))


def top_k(scores, k=10):
    """Return ``(position, id, score)`` for the ``k`` highest scores."""
    ranked = sorted(scores, key=lambda vertex: (-round(scores[vertex], 9), vertex))
    return [
        (position, vertex, scores[vertex])
        for position, vertex in enumerate(ranked[:k], 1)
    ]


def top_lists_until_repeat(vertices, edges, reset=0.15):
    rankings = []
    while True:
        rankings.append(top_k(pagerank(vertices, edges, len(rankings) + 1, reset)))
        if len(rankings) > 1 and [row[1] for row in rankings[-1]] == [
            row[1] for row in rankings[-2]
        ]:
            return rankings


def suggestions(friends, k=5):
    """Return each person's top ``k`` friend suggestions as ``(id, position, candidate, mutual friend count)``."""
    result = []
    for person, direct_friends in friends.items():
        mutual_counts = Counter(
            other
            for friend in direct_friends
            for other in friends[friend]
            if other != person and other not in direct_friends
        )
        result += [(person, *row) for row in top_k(mutual_counts, k)]
    return result


def core_numbers(adjacency):
    """Compute the k-core decomposition by repeatedly removing a minimum-degree vertex."""
    degrees = {vertex: len(adjacent) for vertex, adjacent in adjacency.items()}
    cores = {}
    current_core = 0
    heap = sorted((degree, vertex) for vertex, degree in degrees.items())
    while heap:
        degree, vertex = heapq.heappop(heap)
        if vertex not in cores:
            cores[vertex] = current_core = max(current_core, degree)
            for neighbour in adjacency[vertex]:
                degrees[neighbour] -= 1
                heapq.heappush(heap, (degrees[neighbour], neighbour))
    return cores


def modularity(adjacency, community):
    total_degree = sum(map(len, adjacency.values()))
    internal_degree, volume = Counter(), Counter()
    for vertex, adjacent in adjacency.items():
        volume[community[vertex]] += len(adjacent)
        internal_degree[community[vertex]] += sum(
            community[neighbour] == community[vertex] for neighbour in adjacent
        )
    return sum(
        internal_degree[label] / total_degree - (volume[label] / total_degree) ** 2
        for label in volume
    )


def similar_pairs(edges, threshold=0.7, min_targets=5):
    targets = {
        src: {dst for dst, _ in out_edges}
        for src, out_edges in outgoing_edges(edges).items()
    }
    targets = {src: dsts for src, dsts in targets.items() if len(dsts) >= min_targets}
    sources = outgoing_edges(
        (dst, src) for src, dsts in targets.items() for dst in dsts
    )
    pairs = []
    for src, dsts in targets.items():
        for other, overlap in Counter(
            other for dst in dsts for other, _ in sources[dst] if other > src
        ).items():
            if (
                similarity := overlap / (len(dsts) + len(targets[other]) - overlap)
            ) >= threshold:
                pairs.append((src, other, similarity))
    return pairs
