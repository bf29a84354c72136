"""Weighted MinHash signatures by throwing darts.

Every element of a weighted set owns a strip as wide as its weight.  Darts fall
on the strip at rate one for each unit of width and time; their times and places
are hashes of the element alone, so equal elements get equal darts in every
set.  Each dart aims at one coordinate of the signature, and a coordinate keeps
its earliest dart.  Two signatures then agree in a coordinate with probability
equal to the sets' weighted Jaccard similarity.  Only darts before a time limit
are made, about ``k ln k`` in total however large the set is.
"""

from __future__ import annotations

import numpy as np

from reelsense.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def _strips(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strips cut at weights 1, 2, 4, ...: seed, width, the part that the weight covers, and owner."""
    strips = [(elements, np.ones(len(elements)), np.minimum(weights, 1.0), owner)]
    low = 1
    while (more := weights > low).any():
        seeds = mix(elements[more] + np.uint64(low * int(_STEP) % (1 << 64)))
        strips.append((seeds, np.full(len(seeds), float(low)), np.minimum(weights[more] / low - 1, 1.0), owner[more]))
        low *= 2
    return tuple(np.concatenate(parts) for parts in zip(*strips))


def _throw(seeds, widths, covered, owner, limits):
    """Times, identities and owners of all darts before their set's limit, in blocks of growing length."""
    clock, number, block = np.zeros(len(seeds)), 1, 1
    while len(seeds):
        darts = mix(seeds[:, None] + np.arange(number, number + block, dtype=np.uint64) * _STEP)
        times = clock[:, None] + np.cumsum(-np.log(_unit(darts)), axis=1) / widths[:, None]
        strip, nth = np.nonzero(times <= limits[owner][:, None])
        hit = darts[strip, nth]
        inside = _unit(mix(hit ^ _STEP)) <= covered[strip]
        yield times[strip, nth][inside], hit[inside], owner[strip][inside]
        more = times[:, -1] <= limits[owner]
        seeds, widths, covered, owner, clock = seeds[more], widths[more], covered[more], owner[more], times[more, -1]
        number, block = number + block, 2 * block


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_sets: int, k: int) -> np.ndarray:
    """``k`` dart identities for each of ``n_sets`` sets, as an array of shape (n_sets, k).

    Element ``i`` (64 bits, distinct within a set) of weight ``weights[i]`` > 0
    belongs to set ``owner[i]``; every set needs an element.
    """
    result, filled = np.zeros(n_sets * k, np.uint64), np.zeros(n_sets * k, bool)
    limits = (k * np.log(k) + k) / np.bincount(owner, weights, n_sets)
    strips = _strips(elements, weights, owner)
    while len(strips[0]):
        times, darts, sets = (np.concatenate(parts) for parts in zip(*_throw(*strips, limits)))
        order = np.argsort(times)[::-1]  # the earliest dart is written last and stays
        coordinate = sets * k + (mix(darts + _STEP) % np.uint64(k)).astype(np.int64)
        result[coordinate[order]] = darts[order]
        filled[coordinate] = True
        # Sets with a coordinate that no dart has reached throw again for twice the time.
        unfinished = ~filled.reshape(n_sets, k).all(axis=1)
        limits *= 2
        strips = tuple(part[unfinished[strips[3]]] for part in strips)
    return result.reshape(n_sets, k)
