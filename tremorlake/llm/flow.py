"""Minimum-cost allocation of shared word pools to per-source quotas.

In the flow network, a pool has one supply edge per quarter epoch, each more expensive than the
last: the cost of repeating text grows with the number of times it has been used. Edges from a pool
to its sources, and from a source to its quota, have zero cost. A shortest augmenting path therefore
always starts on the cheapest supply edge that can still reach an unfilled quota, so the successive
shortest path algorithm reduces to enabling those edges in order and augmenting from each.
"""

from collections import Counter, deque
from collections.abc import Hashable, Mapping, Sequence

STEPS_PER_EPOCH = 4

Source = Hashable
Pool = tuple[Source, ...]


def solve_min_cost_flow(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter[Pool]]:
    """Return the number of words allocated to each source from each pool.

    A pool is identified by its sources and supplies at most `max_epochs` times its size. Quotas are
    filled as far as that limit allows, minimising any convex cost of the number of epochs.
    """
    network = _FlowNetwork(quotas)
    allocated = Counter()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pool, size in pool_sizes.items():
            supply = size * step // STEPS_PER_EPOCH
            while allocated[pool] < supply and (path := network.path_from(pool)):
                allocated[pool] += network.augment(path, supply - allocated[pool])
    return network.drawn


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.drawn: dict[Source, Counter[Pool]] = {
            source: Counter() for source in quotas
        }
        self._room = dict(quotas)
        self._dead_ends: set[Source] = set()

    def path_from(self, start: Pool) -> list[tuple[Pool, Source]]:
        """Find an augmenting path to an unfilled quota, or return an empty list if none exists.

        Each edge displaces flow from the next edge's pool, which can then supply another source.
        """
        visited, queue = set(), deque([(start, [])])
        while queue:
            pool, path = queue.popleft()
            for source in pool:
                if self._room[source]:
                    return [*path, (pool, source)]
            for source in pool:
                if source not in visited and source not in self._dead_ends:
                    visited.add(source)
                    extended_path = [*path, (pool, source)]
                    queue.extend(
                        (next_pool, extended_path) for next_pool in +self.drawn[source]
                    )
        # Remaining quotas never grow, so these sources can be pruned from all later searches.
        self._dead_ends |= visited
        return []

    def augment(self, path: Sequence[tuple[Pool, Source]], supply: int) -> int:
        """Push as much of `supply` along `path` as its capacity allows, and return that amount."""
        reverse_edges = [
            (pool, source) for (_, source), (pool, _) in zip(path, path[1:])
        ]
        _, end = path[-1]
        flow = min(
            supply,
            self._room[end],
            *(self.drawn[source][pool] for pool, source in reverse_edges),
        )
        for pool, source in path:
            self.drawn[source][pool] += flow
        for pool, source in reverse_edges:
            self.drawn[source][pool] -= flow
        self._room[end] -= flow
        return flow
