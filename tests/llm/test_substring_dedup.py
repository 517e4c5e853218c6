"""Tests for induced suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import heapq
import random
from collections import Counter
from os.path import commonprefix

import pytest

from pagejury.llm.induced_sort import sorted_suffixes
from pagejury.llm.spill import DiskQueue, SpillContext
from pagejury.llm.substring_dedup import SubstringDedup
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    assert_preserves_other_columns,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(records, window_size):
    texts = [(text or "").encode() for _, text in records]
    hashes_by_doc = [
        [
            hash(text[pos : pos + window_size])
            for pos in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    for (doc_id, _), text, hashes in zip(records, texts, hashes_by_doc):
        spans = []
        for pos in (
            pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            if spans and pos <= spans[-1]["end"]:
                spans[-1]["end"] = pos + window_size
            else:
                spans.append({"start": pos, "end": pos + window_size})
        kept_bytes = bytearray(text)
        for span in reversed(spans):
            del kept_bytes[span["start"] : span["end"]]
        yield doc_id, spans, bytes(kept_bytes)


def assert_matches_brute_force(spark, records, dedup):
    result = dedup.annotate(with_clashing_columns(documents(spark, records)))
    expected = list(brute_force_dedup(records, dedup.min_bytes))
    assert_rows_equal(result.select("doc_id", "removed_spans", "kept_bytes"), expected)
    return result


@pytest.mark.parametrize("capacity", [5, 10**6])
def test_suffix_order_and_lcp_match_naive_sort(tmp_path, capacity):
    rng = random.Random(capacity)
    fibonacci = [(0,), (0, 1)]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    cases = [[], [()], [(7,) * 9] * 2, fibonacci] + [
        [
            tuple(rng.choices(range(alphabet_size), k=rng.randrange(30)))
            for _ in range(4)
        ]
        for alphabet_size in [2, 3, 20] * (8 if capacity == 5 else 200)
    ]
    for strings in cases:
        suffixes = sorted(
            (string[pos:], string_id, pos)
            for string_id, string in enumerate(strings)
            for pos in range(len(string))
        )
        expected = [
            (string_id, pos, len(commonprefix([suffix, previous[0]])))
            for previous, (suffix, string_id, pos) in zip([((),), *suffixes], suffixes)
        ]
        assert (
            list(
                sorted_suffixes(
                    enumerate(strings), SpillContext(str(tmp_path), capacity)
                )
            )
            == expected
        )
    assert not list(tmp_path.iterdir())


def test_queue_spills_to_disk_and_pops_in_order(tmp_path):
    rng = random.Random(0)
    reference_heap = []
    queue = DiskQueue(SpillContext(str(tmp_path), 20))
    for step in range(6000):
        item = rng.random(), step
        queue.push(item)
        heapq.heappush(reference_heap, item)
        if step % 3 == 0:
            assert queue.pop() == heapq.heappop(reference_heap)
        assert len(queue.heap) < 100
    assert list(tmp_path.iterdir())
    assert [queue.pop() for _ in reference_heap] == sorted(
        reference_heap
    ) and not queue.heap


def test_handles_edge_case_rows_and_boundaries(spark):
    base = generate_text(1, 600, "abcé😀")
    long_text = generate_text(2, 40_000)
    passage = generate_text(3, 200)
    records = [
        *((seed, replace_random_words(base, seed, seed % 7)) for seed in range(20)),
        *[(20, f"<{passage[:399]}>"), (21, f"[{passage[:399]}]")],
        *[
            (22, f"<{passage[500:900]}>"),
            (23, f"[{passage[500:900]}]"),
            (24, passage[500:900]),
        ],
        *[(25, "x" * 400), (26, "y" * 401), (27, "ab " * 30_000), (28, None), (29, "")],
        *[
            (30, long_text),
            (31, long_text[65_000:66_500]),
            (32, long_text[-300:] + base[:300]),
        ],
        *[
            (33, generate_text(4, 90) * 2),
            (34, generate_text(5, 90)),
            (34, generate_text(5, 90)),
            (34, generate_text(6, 90)),
        ],
        *[
            (None, generate_text(7, 90)),
            (None, f"{generate_text(8, 90)} {generate_text(7, 90)}"),
        ],
    ]
    assert_preserves_other_columns(
        assert_matches_brute_force(spark, records, SubstringDedup()), "kept_bytes"
    )


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(16, symbols_per_window=16),
        SubstringDedup(17, symbols_per_window=3, queue_capacity=200),
        SubstringDedup(16, pieces_per_anchor=3),
    ],
    ids=["byte symbols", "spilled", "crowded anchors"],
)
def test_result_is_independent_of_tuning_parameters(spark, as_if_large, dedup):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:3])), dedup)


def test_empty_input_returns_no_rows(spark):
    assert rows(SubstringDedup().annotate(documents(spark, []))) == []
