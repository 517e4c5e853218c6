"""External-memory suffix and LCP arrays using induced sorting (Bingmann, Fischer, Osipov 2013).

A suffix is *L-type* if it is greater than the next suffix, and *S-type* otherwise. An S-type suffix
that follows an L-type one is *LMS* (leftmost S-type). The substrings between consecutive LMS
positions are sorted and named by rank, and the reduced strings of names, at most half as long, are
sorted recursively. From the sorted LMS suffixes, an ascending pass induces the order of all L-type
suffixes, and a descending pass induces the order of all S-type suffixes.

No step needs random access. Each suffix passes through sorters and priority queues as a tuple
holding its preceding symbols, back to the previous LMS position, and its longest common prefix
(LCP) values. Only individual strings must fit in memory.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Reversible
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter, neg, pos

from pagejury.llm.spill import DiskQueue, SpillContext

type Symbols = tuple[int, ...]
type Strings = Iterable[tuple[int, Symbols, list[int]]]
"""The id, symbols and LMS positions of each string."""
type Suffix = tuple[int, int, int, int, Symbols]
"""String id, position, first symbol, run length of that symbol, and preceding symbols."""


def sorted_suffixes(
    strings: Iterable[tuple[int, Symbols]], spill: SpillContext
) -> Iterator[tuple[int, int, int]]:
    """Yield each suffix's string id, position and LCP with the previous one, in ascending order.

    ``strings`` must be sorted by ascending id. Equal suffixes of different strings keep that order.
    """
    strings = spill.tape(
        (string_id, symbols, _find_lms_positions(symbols))
        for string_id, symbols in strings
        if symbols
    )
    final_suffixes = (
        (
            string_id,
            len(symbols) - 1,
            symbols[-1],
            1,
            symbols[lms_positions[-1] if lms_positions else 0 : -1],
        )
        for string_id, symbols, lms_positions in strings
    )
    ascending = _induce(_sort_lms_suffixes(strings, spill), final_suffixes, pos, spill)
    l_suffixes = spill.tape(
        (suffix, lcp) for suffix, lcp, is_induced in ascending if is_induced
    )
    descending = _induce(_reverse_with_lcp(l_suffixes), (), neg, spill)
    locations = spill.tape((suffix[:2], lcp) for suffix, lcp, _ in descending)
    return ((*location, lcp) for location, lcp in _reverse_with_lcp(locations))


def _induce(
    seeds: Iterator[tuple[Suffix, int]],
    final_suffixes: Iterable[Suffix],
    sort_key: Callable[[int], int],
    spill: SpillContext,
) -> Iterator[tuple[Suffix, int, bool]]:
    """Merge sorted ``seeds`` with the suffixes they induce, yielding ``(suffix, lcp, is_induced)``.

    First symbols are processed in ascending ``sort_key`` order, which sets the pass direction.
    Induced suffixes with the same first symbol are ordered by their successors' ranks, and their
    LCP is the successors' LCP plus one. To answer that range minimum query, ``lcp_starts[d]`` holds
    the rank from which all suffixes share more than ``d`` symbols with the current one.
    """
    queue = DiskQueue(spill)
    for suffix in final_suffixes:
        queue.push((sort_key(suffix[2]), -1, (), suffix))
    heap, seed = queue.heap, next(seeds, None)
    seed_key = seed and sort_key(seed[0][2])
    rank, lcp_starts = 0, ()
    prev_symbol = prev_successor_rank = prev_run_length = None
    while heap or seed:
        if heap and (not seed or heap[0][0] <= seed_key):
            key, successor_rank, successor_lcp_starts, suffix = queue.pop()
        else:
            key, successor_rank, (suffix, lcp) = seed_key, None, seed
            seed = next(seeds, None)
            seed_key = seed and sort_key(seed[0][2])
        is_induced = successor_rank is not None
        string_id, position, symbol, run_length, preceding = suffix
        if symbol != prev_symbol:
            lcp = 0
        elif is_induced:
            lcp = 1 + bisect_right(successor_lcp_starts, prev_successor_rank)
        elif prev_successor_rank is not None:
            # An L-type and an S-type suffix diverge where the shorter of their leading runs ends.
            lcp = min(run_length, prev_run_length)
        lcp_starts = (
            lcp_starts[:lcp] + (rank - 1,) * (lcp - len(lcp_starts)) if lcp else ()
        )
        yield suffix, lcp, is_induced
        if preceding and (
            (new_key := sort_key(preceding[-1])) > key or is_induced and new_key == key
        ):
            new_run_length = run_length + 1 if new_key == key else 1
            queue.push(
                (
                    new_key,
                    rank,
                    lcp_starts,
                    (
                        string_id,
                        position - 1,
                        preceding[-1],
                        new_run_length,
                        preceding[:-1],
                    ),
                )
            )
        prev_symbol = symbol
        prev_successor_rank = successor_rank
        prev_run_length = run_length
        rank += 1


def _sort_lms_suffixes(
    strings: Strings, spill: SpillContext
) -> Iterator[tuple[Suffix, int]]:
    """Yield LMS suffixes in ascending order, converting LCPs from reduced to original symbols."""
    if not any(lms_positions for _, _, lms_positions in strings):
        return
    order = chain(
        sorted_suffixes(_reduce_strings(strings, spill), spill), [(None, None, 0)]
    )
    by_location = spill.sort(
        (string_id, index, rank, prev_lcp, next_lcp)
        for rank, ((string_id, index, prev_lcp), (*_, next_lcp)) in enumerate(
            pairwise(order)
        )
    )
    by_rank = spill.sort(
        (
            rank,
            _suffix_at(
                string_id,
                symbols,
                lms_positions[index],
                lms_positions[index - 1] if index else 0,
            ),
            _locate_divergence(symbols, lms_positions, index, prev_lcp),
            _locate_divergence(symbols, lms_positions, index, next_lcp)[1],
        )
        for string_id, symbols, lms_positions in strings
        for _, index, rank, prev_lcp, next_lcp in islice(
            by_location, len(lms_positions)
        )
    )
    prev_substring = ()
    for _, suffix, (matched_length, substring), substring_for_next in by_rank:
        yield suffix, matched_length + _common_prefix_length(prev_substring, substring)
        prev_substring = substring_for_next


def _reduce_strings(
    strings: Strings, spill: SpillContext
) -> Iterator[tuple[int, Symbols]]:
    """Reduce each string to the ranks of its LMS substrings."""
    # A substring ending at an LMS position sorts after one that is L-type there and continues.
    substrings = spill.sort(
        (
            (*symbols[start : end + 1], math.inf) if end else symbols[start:],
            string_id,
            start,
        )
        for string_id, symbols, lms_positions in strings
        for start, end in pairwise([*lms_positions, None])
    )
    ranks = spill.sort(
        (string_id, start, rank)
        for rank, (_, occurrences) in enumerate(groupby(substrings, itemgetter(0)))
        for _, string_id, start in occurrences
    )
    for string_id, entries in groupby(ranks, itemgetter(0)):
        yield string_id, tuple(map(itemgetter(2), entries))


def _find_lms_positions(symbols: Symbols) -> list[int]:
    lms_positions, candidate = [], None
    for position, (prev_symbol, symbol) in enumerate(pairwise(symbols), 1):
        if symbol < prev_symbol:
            candidate = position
        elif symbol > prev_symbol and candidate:
            lms_positions.append(candidate)
            candidate = None
    return lms_positions


def _suffix_at(
    string_id: int, symbols: Symbols, position: int, prev_lms_position: int
) -> Suffix:
    preceding = symbols[prev_lms_position:position]
    return (
        string_id,
        position,
        symbols[position],
        _find_run_end(symbols, position) - position,
        preceding,
    )


def _locate_divergence(
    symbols: Symbols, lms_positions: list[int], index: int, reduced_lcp: int
) -> tuple[int, Symbols]:
    """Return the length of ``reduced_lcp`` LMS substrings from ``index``, and the next substring.

    That substring includes its trailing run, because a common prefix can extend into it.
    """
    next_index = index + reduced_lcp
    if next_index >= len(lms_positions):
        return len(symbols) - lms_positions[index], ()
    end = (
        _find_run_end(symbols, lms_positions[next_index + 1])
        if next_index + 1 < len(lms_positions)
        else None
    )
    return (
        lms_positions[next_index] - lms_positions[index],
        symbols[lms_positions[next_index] : end],
    )


def _find_run_end(symbols: Symbols, start: int) -> int:
    end = start + 1
    while end < len(symbols) and symbols[end] == symbols[start]:
        end += 1
    return end


def _common_prefix_length(left: Symbols, right: Symbols) -> int:
    length = 0
    for left_symbol, right_symbol in zip(left, right):
        if left_symbol != right_symbol:
            break
        length += 1
    return length


def _reverse_with_lcp[T](items: Reversible[tuple[T, int]]) -> Iterator[tuple[T, int]]:
    """Yield items in reverse, each paired with its LCP with the previously yielded item."""
    lcp = 0
    for item, original_lcp in reversed(items):
        yield item, lcp
        lcp = original_lcp
