"""Suffix arrays in linear grouping steps, without recursive renaming."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(text: list[int]) -> list[int]:
    """Order of the suffixes of a list of numbers above 0.

    Suffixes start in groups of one first symbol. Groups are taken in descending order. Each
    member points to the nearest earlier suffix of a smaller group, and suffixes pointed to
    more often move up into groups of their own, until a group holds the suffixes with one
    Lyndon prefix. A pass in ascending order then emits each group from its start: an emitted
    suffix places the one before it, and that the suffixes along its pointers.
    """
    text = [*text, 0]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group = [0] * n, [0] * n  # place in the order; first place of the suffix's group
    size: dict[int, int] = {}
    for at, i in enumerate(order):
        place[i] = at
        group[i] = group[order[at - 1]] if at and text[order[at - 1]] == text[i] else at
        size[group[i]] = size.get(group[i], 0) + 1

    smaller = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        votes: Counter[int] = Counter()
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                votes[j] += 1
        moving: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for j, count in votes.items():
            moving[count][group[j]].append(j)
        for count in sorted(moving, reverse=True):
            for old, members in moving[count].items():
                if len(members) == size[old]:
                    continue
                size[old] -= len(members)
                first = old + size[old]
                size[first] = len(members)
                for at, j in enumerate(members, first):
                    other, was = order[at], place[j]
                    order[at], order[was] = j, other
                    place[j], place[other] = at, was
                for j in members:
                    group[j] = first
        end = start

    free = {start: start for start in size}
    result = [-1] * n
    result[0] = n - 1
    placed = [False] * n
    placed[n - 1] = True
    for at in range(n):
        s = result[at] - 1
        while s >= 0 and not placed[s]:
            result[free[group[s]]] = s
            free[group[s]] += 1
            placed[s] = True
            s = smaller[s]
    return result[1:]
