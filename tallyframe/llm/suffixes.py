"""Suffix arrays by linear grouping."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in sorted order. `text` must end in its only smallest value.

    Suffixes are grouped by their first value, and groups are processed from the highest down. Each member points to the
    nearest earlier suffix of a lower group. A suffix pointed to moves up within its group, further the
    more members point to it; in the end a group holds the suffixes with one longest Lyndon prefix. Then, from
    the smallest suffix on, each one passes its place on to the suffixes whose Lyndon prefix ends where it starts.
    """
    n = len(text)
    members = [[] for _ in range(max(text) + 1)]
    for i, value in enumerate(text):
        members[value].append(i)
    members = [m for m in members if m]
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    below, top = list(range(-1, len(members) - 1)), len(members) - 1
    above = list(range(1, len(members) + 1))  # groups below the one in process always have one above
    before, done = [-1] * n, bytearray(n)
    order = []
    g = top
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        members[g] = None
        if own:
            order.append((g, len(own)))
            for i in own:
                done[i] = 1
            pointed = []
            for i in own:
                j = i - 1
                while j >= 0 and done[j]:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    pointed.append(j)
            if len(pointed) == 1:
                moves = {1: pointed}
            else:
                moves = defaultdict(list)
                for j, times in Counter(pointed).items():
                    moves[times].append(j)
            for times in sorted(moves, reverse=True):
                risen = {}
                for j in sorted(moves[times]):
                    old = group[j]
                    new = risen.get(old)
                    if new is None:
                        new = risen[old] = len(members)
                        members.append([])
                        below.append(old)
                        above.append(above[old])
                        below[above[old]] = new
                        above[old] = new
                    members[new].append(j)
                    group[j] = new
        g = below[g]
    free, place = {}, 0
    for g, size in reversed(order):
        free[g] = place
        place += size
    out, placed = [0] * n, bytearray(n)
    out[0] = n - 1
    placed[n - 1] = 1
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            placed[j] = 1
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            j = before[j]
    return out
