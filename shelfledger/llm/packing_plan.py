"""Plan how to pack chunks into fixed-capacity sequences from a histogram of chunk lengths.

A *configuration* is one way to fill a sequence. The configuration linear program (Gilmore and
Gomory, 1961) chooses how often to use each one so that the fewest sequences cover all chunks. It
has one constraint per length, so its size depends on the capacity and not on the corpus.

The LP is solved with multiplicative weights. Each length has a dual price, which rises while the
length is under-covered and falls while it is over-covered. Each configuration has a weight, which
rises while the total price of its chunks exceeds the unit cost of a sequence. New configurations
come from a knapsack over the prices (column generation). Finally, the weights are rounded down and
the remaining chunks are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

# (length, chunk count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
Plan = Counter[Configuration]

# Wasting a fraction w of the capacity scales a weight by exp(-w * _SHARPNESS) per round.
_SHARPNESS = 30.0
_UPDATES_PER_ROUND = 40
# Initial weight of a new configuration, as a fraction of its maximum feasible number of uses.
_INITIAL_WEIGHT_FRACTION = 1e-3
_NEGLIGIBLE_WEIGHT = 1e-6


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_rounds: int = 30
) -> Plan:
    """Return the number of sequences per configuration, covering every chunk exactly once.

    ``histogram`` maps each length from 1 to ``capacity`` to its chunk count. The LP is initialised
    with a best-fit solution. Weights are rounded after every round, and the best plan is returned.
    """
    if not histogram:
        return Counter()
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    program = _LinearProgram(
        histogram, capacity, complete_by_best_fit(Counter(), histogram, capacity)
    )
    best_plan = None
    for _ in range(max_rounds):
        program.add(find_best_configurations(program.prices))
        program.reweigh()
        plan = _round_down(program.weights, histogram, capacity)
        if best_plan is None or plan.total() < best_plan.total():
            best_plan = plan
        if best_plan.total() == lower_bound:
            break
    return best_plan


class _LinearProgram:
    """LP solver state: ``weights`` of the active configurations and dual ``prices`` by length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int, start: Plan):
        self._histogram = histogram
        self._demand = np.array(
            [histogram.get(n, 0) for n in range(capacity + 1)], float
        )
        self.prices = np.linspace(0, 1, capacity + 1) * (self._demand > 0)
        self.weights: dict[Configuration, float] = dict(start)

    def add(self, configurations: Iterable[Configuration]) -> None:
        for configuration in configurations:
            if max_uses := _max_configuration_uses(configuration, self._histogram):
                self.weights.setdefault(
                    configuration, _INITIAL_WEIGHT_FRACTION * max_uses
                )

    def reweigh(self) -> None:
        config_indices = np.repeat(
            np.arange(len(self.weights)), [len(config) for config in self.weights]
        )
        lengths, copies = np.array(
            [pair for config in self.weights for pair in config]
        ).T
        initial_weights = np.array(list(self.weights.values()), float)
        for _ in range(_UPDATES_PER_ROUND):
            config_values = np.bincount(config_indices, copies * self.prices[lengths])
            weights = initial_weights * np.exp(
                np.minimum(_SHARPNESS * (config_values - 1), 20)
            )
            coverage = np.bincount(
                lengths, copies * weights[config_indices], len(self.prices)
            )
            demand_ratio = np.clip(
                self._demand / np.maximum(coverage, 1e-12), 1e-3, 1e3
            )
            self.prices *= demand_ratio ** (1 / _SHARPNESS)
        self.weights = {
            configuration: weight
            for configuration, weight in zip(self.weights, weights.tolist())
            if weight > _NEGLIGIBLE_WEIGHT
        }


def find_best_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length with a non-zero price.

    ``prices`` is indexed by length, up to the capacity. All lengths share one knapsack table.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    configs: list[Configuration] = [()]
    for space in range(1, capacity + 1):
        candidate_values = prices[space:0:-1] + best_values[:space]
        remainder = int(candidate_values.argmax())
        best_values[space] = candidate_values[remainder]
        length = space - remainder
        configs.append(
            _add_to_configuration(configs[remainder], length, 1)
            if prices[length]
            else configs[remainder]
        )
    return [
        _add_to_configuration(configs[capacity - n], n, 1)
        for n in np.flatnonzero(prices).tolist()
    ]


def _round_down(
    weights: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> Plan:
    remaining, plan = dict(histogram), Counter()
    for configuration, weight in weights.items():
        if weight >= 1 and (
            uses := min(int(weight), _max_configuration_uses(configuration, remaining))
        ):
            plan[configuration] = uses
            for length, copies in configuration:
                remaining[length] -= uses * copies
    return complete_by_best_fit(plan, remaining, capacity)


def complete_by_best_fit(
    plan: Plan, histogram: Mapping[int, int], capacity: int
) -> Plan:
    """Add chunks to a plan using best-fit decreasing, opening new sequences as needed.

    Identical sequences are filled in bulk, so the runtime does not grow with the chunk counts.
    """
    by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_sequences(
        configuration: Configuration, free_space: int, count: int
    ) -> None:
        if count:
            if not by_free_space[free_space]:
                insort(free_spaces, free_space)
            by_free_space[free_space].append((configuration, count))

    for configuration, count in plan.items():
        add_sequences(
            configuration,
            capacity - sum(n * copies for n, copies in configuration),
            count,
        )
    add_sequences((), capacity, sum(histogram.values()))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            configuration, count = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                del free_spaces[index]
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            add_sequences(configuration, free_space, count - n_filled)
            add_sequences(
                _add_to_configuration(configuration, length, copies),
                free_space - length * copies,
                n_filled,
            )
            remaining -= n_filled * copies

    completed_plan = Counter()
    for free_space in free_spaces:
        for configuration, count in (
            by_free_space[free_space] if free_space < capacity else ()
        ):
            completed_plan[configuration] += count
    return completed_plan


def _add_to_configuration(
    configuration: Configuration, length: int, copies: int
) -> Configuration:
    merged = dict(configuration)
    merged[length] = merged.get(length, 0) + copies
    return tuple(sorted(merged.items(), reverse=True))


def _max_configuration_uses(
    configuration: Configuration, histogram: Mapping[int, int]
) -> int:
    return min(histogram[length] // copies for length, copies in configuration)
