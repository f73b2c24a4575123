"""Suffix arrays by linear grouping over Lyndon prefixes."""

from __future__ import annotations


def lyndon_groups(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """Suffixes in the order of their longest Lyndon prefixes.

    Returns the positions group by group in ascending order, the place at which
    each position's group starts, and the length of each position's Lyndon prefix.

    Groups start as those of equal first bytes and are handled in descending order.
    Each member finds its previous position of a smaller group; that one's prefix
    grows by the member's, so it moves up behind the rest of its group, further the
    more members point to it.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, length, previous = [0] * n, [0] * n, [1] * n, [-1] * n
    ends = [0] * (n + 1)
    start = 0
    for rank, position in enumerate(order):
        if text[position] != text[order[start]]:
            start = rank
        place[position], group[position], ends[start] = rank, start, rank + 1
    high = n
    while high:
        low = group[order[high - 1]]
        pointed: dict[int, int] = {}
        for position in sorted(order[low:high]):
            before = position - 1
            while before >= 0 and group[before] >= low:
                before = previous[before]
            previous[position] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        added = length[order[low]]
        subset: tuple[int, int] | None = None
        end = top = 0
        for position in sorted(pointed, key=lambda p: (group[p], pointed[p]), reverse=True):
            home, count = group[position], pointed[position]
            if subset != (home, count):
                if subset is not None:
                    _close(order, group, ends, subset[0], end, top)
                end = top = ends[home]
                subset = (home, count)
            end -= 1
            other = order[end]
            order[place[position]], place[other] = other, place[position]
            order[end], place[position] = position, end
            length[position] += count * added
        if subset is not None:
            _close(order, group, ends, subset[0], end, top)
        high = low
    return order, group, length


def _close(order: list[int], group: list[int], ends: list[int], home: int, start: int, end: int) -> None:
    """Make the places from start to end a group of their own; what is left of the old group ends before it."""
    if start > home:
        ends[home] = start
        for position in order[start:end]:
            group[position] = start
    ends[start] = end


def suffix_array(text: bytes) -> list[int]:
    """Positions of all suffixes in lexicographic order.

    A suffix is its Lyndon prefix and the next smaller suffix.  So once a suffix has
    its rank, those that continue with it take the next free place of their groups.
    """
    _, group, length = lyndon_groups(text)
    n = len(text)
    continued: list[list[int]] = [[] for _ in range(n + 1)]
    for position in range(n):
        continued[position + length[position]].append(position)
    ranks = [0] * n
    free = list(range(n))
    for rank in range(-1, n):
        for position in continued[n if rank < 0 else ranks[rank]]:
            start = group[position]
            ranks[free[start]] = position
            free[start] += 1
    return ranks
