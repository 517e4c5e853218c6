"""Prefix filtering with k-wise signatures, after Wang, Xiao, Qin, Wang, Zhang and Ishikawa (2016).

Tokens are sorted by ascending frequency and split into frequency classes. A rare token is a
signature by itself; frequent tokens are combined into pairs or triples, which are far more
selective. A group of n tokens combined k at a time guarantees a shared signature unless n - k + 1
of them are missing from the other set. This number is the group's coverage. The prefix is extended
until its total coverage exceeds the number of tokens that a similar set can be missing.

Combinations are generated only within small hash groups, so their number stays proportional to the
set size. The number of groups depends on the size band, a power of two. A set emits signatures for
its own band and for each lower band that could contain a match, which also acts as a length filter.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from pagejury.llm.arrays import HASH_BASE, concatenated_ranges, run_bounds

# Minimum frequencies at which tokens are combined into pairs and triples, respectively.
CLASS_BOUNDS = (64, 4096)
TOKENS_PER_GROUP = 6


def signatures(
    tokens: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return signature hashes; sets with Jaccard similarity >= ``threshold`` share at least one.

    ``tokens`` must be sorted and distinct. A token must have the same count in all sets, and a
    count of 1 only if no other set contains it.
    """
    min_overlap = math.ceil(len(tokens) * threshold)
    coverage = len(tokens) - min_overlap + 1
    frequency_order = np.argsort(counts, kind="stable")
    singleton_count = int((counts == 1).sum())
    if singleton_count >= coverage:
        return tokens[:0]
    shared = frequency_order[singleton_count:]
    arities = 1 + np.searchsorted(CLASS_BOUNDS, counts[shared], side="right")
    band_signatures = []
    for band in range(min_overlap.bit_length() - 1, len(tokens).bit_length()):
        # With this few groups, fewer than min_overlap tokens add no coverage, so every prefix
        # can reach the required coverage.
        group_count = (threshold.numerator << band) // (
            threshold.denominator * TOKENS_PER_GROUP
        )
        hashes = _prefix_signatures(
            tokens[shared], arities, group_count, coverage - singleton_count
        )
        band_signatures.append(hashes + np.uint64(band))
    return np.concatenate(band_signatures)


def _prefix_signatures(
    tokens: np.ndarray, arities: np.ndarray, group_count: int, coverage: int
) -> np.ndarray:
    if not group_count or arities[coverage - 1] == 1:
        return tokens[:coverage]
    groups = arities * group_count + (tokens % np.uint64(group_count)).astype(int)
    group_order = np.argsort(groups, kind="stable")
    bounds = run_bounds(groups[group_order])
    ranks = np.empty(len(tokens), int)
    ranks[group_order] = np.arange(1, len(tokens) + 1) - np.repeat(
        bounds[:-1], np.diff(bounds)
    )
    last_index = np.flatnonzero(ranks >= arities)[coverage - 1]
    prefix = group_order[group_order <= last_index]
    return _hash_combinations(tokens[prefix], arities[prefix], groups[prefix])


def _hash_combinations(
    tokens: np.ndarray, arities: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Hash every k-combination of tokens in each group of arity k. ``groups`` must be sorted."""
    group_ends = np.searchsorted(groups, groups, side="right")
    last_idx = np.arange(len(tokens))
    hashes = tokens
    results = []
    for size in range(1, arities.max() + 1):
        is_complete = arities[last_idx] == size
        results.append(hashes[is_complete])
        last_idx = last_idx[~is_complete]
        hashes = hashes[~is_complete]
        hashes = np.repeat(
            hashes * np.uint64(HASH_BASE), group_ends[last_idx] - last_idx - 1
        )
        last_idx = concatenated_ranges(last_idx + 1, group_ends[last_idx])
        hashes += tokens[last_idx]
    return np.concatenate(results)
