"""Optimal binary labelling of graph nodes by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost boolean labelling of the nodes, breaking ties in favour of the fewest true labels.

    A positive unary score penalises a false label by its magnitude, and a negative score penalises a true label.
    The magnitude is the capacity of the node's source or sink edge. An edge ``(u, v, cost)`` adds its cost if its
    endpoints have different labels. Dinic's algorithm finds the maximum flow, and nodes reachable from the source in
    the residual graph are labelled true.
    """
    supply = list(unary_scores)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    while True:
        sources = [node for node, amount in enumerate(supply) if amount > 0]
        levels, reachable = dict.fromkeys(sources, 0), sources.copy()
        level_graph: dict[int, list[int]] = {}
        for node in reachable:
            level_graph[node] = []
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in levels:
                    levels[neighbour] = levels[node] + 1
                    reachable.append(neighbour)
                if capacity and levels[neighbour] > levels[node]:
                    level_graph[node].append(neighbour)
        if all(supply[node] >= 0 for node in reachable):
            return [node in levels for node in range(len(supply))]
        for source in sources:
            if level_graph[source]:
                _push_flow(source, supply, residual, level_graph)


def _push_flow(
    source: int,
    supply: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow depth-first through the level graph until the source's supply is exhausted or all paths are blocked."""
    path = [source]
    while path and supply[source]:
        node = path[-1]
        if supply[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                supply[source],
                -supply[node],
                *(residual[tail][head] for tail, head in path_edges)
            )
            for tail, head in path_edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            supply[source] -= flow
            supply[node] += flow
            del path[1:]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
