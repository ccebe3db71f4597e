"""The minimum-bin-slack heuristic for bin packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

It operates on a histogram of item lengths, so its cost scales with bin capacity rather than corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

# A bin's item counts by length, and the number of bins that use this pattern.
BinPattern = tuple[dict[int, int], int]


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items. Ties in slack are common, so try two tie-breakers and return the plan with fewer bins."""
    plans = (
        list(pack_min_slack_bins(length_counts, capacity, priority_fn))
        for priority_fn in (_length_priority, _count_priority)
    )
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def pack_min_slack_bins(
    length_counts: Mapping[int, int],
    capacity: int,
    priority_fn: Callable[[tuple[int, int]], int],
) -> Iterator[BinPattern]:
    """Fill each bin with the longest remaining item plus the combination that minimizes slack.

    A pattern stays optimal while enough of its items remain, so all bins that use it are emitted at once.
    Ties are broken by ``priority_fn``, which is applied to each ``(length, count)`` pair.
    """
    remaining = dict(length_counts)
    while remaining := {
        length: count for length, count in sorted(remaining.items()) if count
    }:
        longest = max(remaining)
        candidates = dict(
            sorted(
                {**remaining, longest: remaining[longest] - 1}.items(),
                key=priority_fn,
                reverse=True,
            )
        )
        combination = find_min_slack_combination(candidates, capacity - longest)
        pattern = {longest: combination.pop(longest, 0) + 1, **combination}
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
        yield pattern, n_bins


def find_min_slack_combination(
    length_counts: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the item counts by length with the largest total within ``capacity``, using bitset subset-sum.

    Lengths are considered in ``length_counts`` order, and each is selected if later ones can complete the total.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums = 1
    steps = []
    for length, count in reversed(list(length_counts.items())):
        remaining_count = min(count, capacity // length)
        batch_size = 1
        while remaining_count:
            steps.append((length, batch_size, reachable_sums))
            reachable_sums |= (reachable_sums << length * batch_size) & capacity_mask
            remaining_count -= batch_size
            batch_size = min(2 * batch_size, remaining_count)
    remaining_sum = reachable_sums.bit_length() - 1
    selected = {}
    for length, batch_size, previous_sums in reversed(steps):
        if (previous_sums << length * batch_size) >> remaining_sum & 1:
            selected[length] = selected.get(length, 0) + batch_size
            remaining_sum -= length * batch_size
    return selected


def _length_priority(item: tuple[int, int]) -> int:
    """Prioritize long items, saving short ones to fill the gaps in later bins."""
    return item[0]


def _count_priority(item: tuple[int, int]) -> int:
    """Prioritize lengths with the largest total size, so every length stays available for later bins."""
    length, count = item
    return length * count
