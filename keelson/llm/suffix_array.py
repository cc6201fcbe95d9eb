"""Suffix arrays by linear grouping.

The suffixes are first sorted into groups by their Lyndon prefix (the longest
prefix smaller than all its own suffixes).  Groups are handled from the largest
down: every member points to the nearest suffix before it in a smaller group,
and the suffixes pointed at move up within their old group, further the more
members point at them.  The order inside the groups then follows from one walk
over the finished part of the array along the same pointers.  No shorter text is
made and sorted on the way, as recursive constructions do.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate


def _lyndon_groups(text: str) -> tuple[list[int], list[int]]:
    """The group of every suffix, named by its first place in the suffix array, and its nearest smaller suffix before it."""
    sizes = Counter(text)
    letters = sorted(sizes)
    first = dict(zip(letters, accumulate((sizes[c] for c in letters), initial=0)))
    group = [first[c] for c in text]
    members: dict[int, list[int]] = {start: [] for start in first.values()}
    for place, start in enumerate(group):
        members[start].append(place)
    size = [0] * len(text)
    start_of_end = [0] * (len(text) + 1)
    for letter, start in first.items():
        size[start] = sizes[letter]
        start_of_end[start + sizes[letter]] = start
    smaller = [-1] * len(text)

    def move(places: list[int], old: int) -> None:
        """Put members of a group into a new one right behind the rest of their group."""
        rest = size[old] - len(places)
        if rest:
            new = old + rest
            for place in places:
                group[place] = new
            members[new] = places
            start_of_end[new + len(places)] = new
            start_of_end[new] = old
            size[new], size[old] = len(places), rest

    end = len(text)
    while end:
        start = start_of_end[end]
        own = members.pop(start)
        if len(own) > end - start:  # members that have moved on are still listed here
            own = [place for place in own if group[place] == start]
        if len(own) > 1:
            own.sort()
        pointed = []
        for place in own:
            before = place - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[place] = before
            if before >= 0:
                pointed.append(before)
        if len(pointed) == 1:
            move(pointed, group[pointed[0]])
        elif pointed:
            moves: dict[tuple[int, int], list[int]] = {}
            for place, times in Counter(pointed).items():
                moves.setdefault((-times, group[place]), []).append(place)
            for times, old in sorted(moves):
                move(moves[times, old], old)
        end = start
    return group, smaller


def suffix_array(text: str) -> list[int]:
    """Where each suffix of the text starts, in the order of their code points; a suffix comes before its extensions."""
    group, smaller = _lyndon_groups(text)
    ordered = [-1] * len(text)
    free = list(range(len(text)))  # the next free place of the group that starts here
    placed = bytearray(len(text) + 1)
    placed[-1] = 1  # stands for the end of a chain of pointers
    place = len(text) - 1
    for rank in range(-1, len(text)):
        if rank >= 0:
            place = ordered[rank] - 1
        while not placed[place]:
            start = group[place]
            ordered[free[start]] = place
            free[start] += 1
            placed[place] = 1
            place = smaller[place]
    return ordered
