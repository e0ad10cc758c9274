"""Minimum-cost binary labeling of graph nodes using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the nodes on the source side of the minimum cut, choosing the smallest set on ties.

    A positive terminal capacity defines an edge from the source to the node, and a negative one an
    edge from the node to the sink. `edges` holds undirected `(u, v, capacity)` tuples, where the
    capacity is the cost of separating the two nodes.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Nodes that are reachable from the source but cannot reach the sink. Later augmenting paths
    # cannot change that, so the BFS skips them, keeping runtime near linear on chain-like graphs.
    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            parents, queue = {start: start}, [start]
            for end in queue:
                if excess[end] < 0:
                    break
                for node, capacity in residual[end].items():
                    if capacity and node not in parents and node not in source_side:
                        parents[node] = end
                        queue.append(node)
            else:
                source_side.update(parents)
                continue

            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side
