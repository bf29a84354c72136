"""Merging sorted runs of strings without comparing known common prefixes again.

A sorted run is front-coded: each string is stored as the number of bytes it
shares with the one before it, and the rest.  A loser tree merges runs.  Every
waiting string knows how many bytes it shares with the string put out last; of
two such strings the one that shares more is the smaller, and only if they share
equally many are they compared, from there on.
"""

from __future__ import annotations

from collections.abc import Sequence

from reelsense.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)

Run = tuple[Sequence[int], Sequence[bytes]]  # shared lengths and rests


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share at least ``known`` bytes."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differing.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> Run:
    """Codes a sorted list of strings."""
    shared, rests, before = [], [], b""
    for string in strings:
        same = common_prefix(before, string)
        shared.append(same)
        rests.append(string[same:])
        before = string
    return shared, rests


def merge_runs(runs: Sequence[Run]) -> tuple[list[int], list[int], list[int]]:
    """Merges front-coded runs: for each string in order its run, its place there, and the length of its common
    prefix with the string before it."""
    width = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [None] * width  # None: the run has ended
    known = [0] * width  # bytes that a head shares with the last string put out, or with whom it lost to
    places = [0] * width

    def advance(run: int, place: int) -> None:
        shared, rests = runs[run]
        places[run] = place
        if place < len(rests):
            known[run] = int(shared[place])
            heads[run] = (heads[run] or b"")[:known[run]] + rests[place]
        else:
            heads[run] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two heads; the loser then knows what it shares with the winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = common_prefix(heads[a], heads[b], known[a])
        if heads[b][same:same + 1] < heads[a][same:same + 1]:
            a, b = b, a
        known[b] = same
        return a, b

    for run in range(len(runs)):
        advance(run, 0)
    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if width > 1 else 0
    order: tuple[list[int], list[int], list[int]] = ([], [], [])
    while heads[winner] is not None:
        for column, value in zip(order, (winner, places[winner], known[winner])):
            column.append(value)
        advance(winner, places[winner] + 1)
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order
