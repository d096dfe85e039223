"""Binary labelling by a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost node labelling, breaking ties by the fewest True labels.

    A positive terminal weight is a source-to-node capacity: the cost of labelling the node False. A
    negative one is a node-to-sink capacity. An edge (a, b, capacity) costs its capacity if the
    labels of its endpoints differ.

    Flow is pushed from each node in turn along shortest augmenting paths. If a node with excess has
    no path to the sink, neither it nor any node it reaches ever will, so they join the source side.
    """
    excess = list(terminal_weights)
    residual = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, is_source_side
            )
            if end is None:
                for node in predecessors:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS predecessor map and the nearest node with residual sink capacity, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
