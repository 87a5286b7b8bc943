"""Weighted source quotas, and a min-cost flow solver to fill them when documents belong to multiple sources."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None

# The sources that a document belongs to.
Pattern = tuple[Source, ...]

# Each pass over a pattern is divided into this many steps of increasing per-word cost.
COST_STEPS_PER_PASS = 8


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict:
    """Allocate ``total`` by weight, capping each share and redistributing the excess to the others by weight."""
    shares = dict.fromkeys(caps, Fraction(0))
    weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: caps[source] / weights[source]):
        shares[source] = min(
            Fraction(caps[source]), total * weights[source] / remaining_weight
        )
        total = total - shares[source]
        remaining_weight = remaining_weight - weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count each pattern supplies to each source, filling quotas as far as possible at minimum cost.

    Each pattern is fed by parallel arcs of increasing cost, which makes the cost of repetition convex: no text is
    repeated while a substitute is still unused. All other arcs have zero cost. The shortest augmenting paths
    therefore use the cheapest arcs with residual capacity, so arcs are enabled in order of cost.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    patterns_by_source = defaultdict(list)
    demand = dict(quotas)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    for step in range(1, max_repeats * COST_STEPS_PER_PASS + 1):
        residual = {
            key: size * step // COST_STEPS_PER_PASS - sum(flow[key].values())
            for key, size in sizes.items()
        }
        for source in quotas:
            while demand[source] and (
                pushed := _augment_flow(
                    source, demand[source], flow, residual, patterns_by_source
                )
            ):
                demand[source] -= pushed
    return flow


def _augment_flow(
    target: Source, demand: int, flow: dict, residual: dict, patterns_by_source: dict
) -> int:
    """Push up to ``demand`` words to ``target`` along the augmenting paths of one BFS, and return the amount pushed.

    A saturated pattern can still reroute flow away from another source if a different pattern makes up the difference.
    """
    paths = {target: []}
    queue = deque([target])
    pushed = 0
    while queue and pushed < demand:
        source = queue.popleft()
        path = paths[source]
        for pattern in patterns_by_source[source]:
            if amount := min(
                demand - pushed,
                residual[pattern],
                *[flow[via][from_source] for via, from_source, _ in path],
            ):
                residual[pattern] -= amount
                flow[pattern][source] += amount
                for via, from_source, to_source in path:
                    flow[via][from_source] -= amount
                    flow[via][to_source] += amount
                pushed += amount
            for neighbor, arc_flow in flow[pattern].items():
                if arc_flow and neighbor not in paths:
                    paths[neighbor] = [*path, (pattern, neighbor, source)]
                    queue.append(neighbor)
    return pushed
