"""Plan data transfers between shards as a minimum-cost flow problem."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# A cross-zone transfer costs less than two moves, so a plan never moves extra bytes to avoid one.
_MOVE_COST, _CROSSING_COST = 2, 1


class Transfer(NamedTuple):
    old_shard: int
    new_shard: int
    size: int


@dataclass
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: "_Arc | None" = None


class FlowNetwork:
    """Minimum-cost maximum flow solver using the primal-dual method.

    Each phase saturates the cheapest augmenting paths, so the number of phases scales with the
    number of distinct path costs rather than the number of nodes.
    """

    def __init__(self):
        self._leaving: dict[Hashable, list[_Arc]] = defaultdict(list)
        self._arcs: dict[tuple, _Arc] = {}

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        arc = self._arcs[tail, head] = _Arc(head, capacity, cost)
        arc.back = _Arc(tail, 0, -cost, arc)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc.back)

    def solve(
        self, source: Hashable, sink: Hashable
    ) -> list[tuple[list[Hashable], int]]:
        """Return the minimum-cost maximum flow as (path, flow) pairs. The graph must be acyclic."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = defaultdict(list)
            for node, (cost, hops) in distances.items():
                for arc in reversed(self._leaving[node]):
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1):
                        admissible_arcs[node].append(arc)
            self._fill(admissible_arcs, source, sink)
        flow_arcs = defaultdict(list)
        for (tail, head), arc in reversed(self._arcs.items()):
            flow_arcs[tail].append(_Arc(head, arc.back.room, arc.cost))
        return self._fill(flow_arcs, source, sink)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Run Bellman-Ford on the residual graph to get each reachable node's min (cost, hops)."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self._leaving[node]:
                distance = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distances or distance < distances[arc.head]
                ):
                    distances[arc.head] = distance
                    queue.append(arc.head)
        return distances

    @staticmethod
    def _fill(
        arcs: dict[Hashable, list[_Arc]], source: Hashable, sink: Hashable
    ) -> list:
        """Push a blocking flow through ``arcs`` and return it as (path, flow) pairs."""
        paths, stack = [], []
        while stack or arcs[source]:
            node = stack[-1].head if stack else source
            if node == sink:
                bottleneck = min(arc.room for arc in stack)
                for arc in stack:
                    arc.room -= bottleneck
                    if arc.back:
                        arc.back.room += bottleneck
                paths.append(([source, *(arc.head for arc in stack)], bottleneck))
                stack = []
            elif not arcs[node]:
                stack.pop()
            elif (arc := arcs[node][-1]).room and (arc.head == sink or arcs[arc.head]):
                stack.append(arc)
            else:
                arcs[node].pop()
        return paths


def equal_capacities(total: int, num_shards: int) -> list[int]:
    """Split ``total`` into ``num_shards`` capacities that differ by at most one."""
    return [(total + shard) // num_shards for shard in range(num_shards)]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit all data into the new shards while moving the fewest bytes.

    New shard ``i`` replaces old shard ``i``, and retained bytes appear as a transfer from ``i`` to
    ``i``. Ties are broken by minimizing the bytes transferred between ``zones``. Transfers are
    routed through one hub per zone, which keeps the network size linear in the number of shards.
    """
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities):
        raise ValueError(
            f"{total} bytes don't fit into capacities of {sum(capacities)}"
        )
    network = FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size)
        network.add(("old", shard), ("leave", zones.get(shard)), total, _MOVE_COST)
    for shard, capacity in enumerate(capacities):
        network.add(("old", shard), ("new", shard), total)
        network.add(("enter", zones.get(shard)), ("new", shard), total)
        network.add(("new", shard), "sink", capacity)
    for zone in dict.fromkeys([None, *zones.values()]):
        network.add(("leave", zone), ("enter", zone), total)
        network.add(("leave", zone), "crossing", total, _CROSSING_COST)
        network.add("crossing", ("enter", zone), total)
    transfer_sizes = defaultdict(int)
    for (_, (_, old), *_, (_, new), _), flow in network.solve("source", "sink"):
        transfer_sizes[old, new] += flow
    return sorted(
        Transfer(old, new, size) for (old, new), size in transfer_sizes.items()
    )
