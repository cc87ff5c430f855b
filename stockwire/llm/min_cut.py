"""Minimum-cost binary labelling of a small graph's nodes using max-flow/min-cut."""

from collections import defaultdict
from collections.abc import Iterable


def find_source_side(
    gains: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Flag the nodes on the source side of the minimum cut, choosing the smallest such side on ties.

    A positive gain is a node's capacity from the source, and a negative gain is its capacity to the
    sink. Edges are undirected (u, v, capacity) tuples. Flow follows shortest augmenting paths. When
    a node has excess flow but no path to the sink, every node reachable from it is assigned to the
    source side and skipped in later searches.
    """
    gains, on_source_side = list(gains), [False] * len(gains)
    residual = [defaultdict(int) for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        queue, parents = [start], {start: start}
        for node in queue:
            if gains[node] < 0:
                path = []
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in parents
                    and not on_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            on_source_side[node] = True
        return []

    for start in range(len(gains)):
        while (
            gains[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(gains[start], -gains[end], *(residual[u][v] for u, v in path))
            gains[start] -= flow
            gains[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
