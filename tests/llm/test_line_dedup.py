"""Tests for line deduplication against brute-force pairwise edit distances."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pagejury.llm.line_dedup import LineDedup, deletion_variants, within_edits
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    assert_preserves_other_columns,
    documents,
    generate_text,
    with_clashing_columns,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(line, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removed_lines_match_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "",
        "short",
        *(generate_text(seed, 2 + seed % 3) for seed in range(25)),
    ]
    texts = [
        [add_typos(rng.choice(base_lines), rng) for _ in range(6)] for _ in range(50)
    ]

    def is_duplicate(line, other):
        is_fuzzy = (
            min(len(line), len(other)) >= 10
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or is_fuzzy and levenshtein(line, other) <= max_edits

    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        removed = []
        for line_no, line in enumerate(map(str.strip, lines)):
            if line and any(is_duplicate(line, other) for other in seen):
                removed.append(line_no)
            seen.add(line)
        kept_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        expected.append((doc_id, removed, "\n".join(kept_lines)))
    docs = documents(spark, enumerate(map("\n".join, texts))).repartition(5)
    result = LineDedup(max_edits).annotate(docs)
    assert_rows_equal(result.select("doc_id", "removed_lines", "kept_text"), expected)


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 60_000)
    many_lines = "\n".join(generate_text(seed, 4) for seed in range(20_000))
    unchanged = [(1, None), (2, ""), (3, "\n \n"), (4, long_line), (6, many_lines)]
    unchanged += [(8, "said in a repeated row")] * 2
    shortened = [
        (5, f"{long_line[:999]}!{long_line[999:]}\n\nnew", "\nnew"),
        (9, "the first line\r\n  the first line\r\nlast", "the first line\r\nlast"),
        (None, "the first lane\nno id", "no id"),
    ]
    emptied = [(7, f"{many_lines}\n\n")]
    docs = documents(spark, unchanged + [row[:2] for row in shortened] + emptied)
    result = LineDedup().apply(with_clashing_columns(docs))
    assert_rows_equal(
        result.select("doc_id", "text"), unchanged + [row[::2] for row in shortened]
    )
    assert_preserves_other_columns(result)


def test_boilerplate_line_is_kept_only_in_first_document(spark, as_if_large):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'all rights reserved\n' || id AS text"
    )
    boilerplate_docs = LineDedup().apply(docs).filter("text != string(doc_id)")
    assert rows(boilerplate_docs) == [(0, "all rights reserved\n0")]


def test_empty_input_returns_no_rows(spark):
    assert rows(LineDedup().annotate(documents(spark, []))) == []


def test_deletion_variants_returns_subsequence_hashes():
    line = "abbç\0cab"
    variants = {
        "".join(chars) for size in (6, 7, 8) for chars in combinations(line, size)
    }
    expected = sorted(deletion_variants(variant, 0)[0] for variant in variants)
    assert deletion_variants(line, 2).tolist() == expected


def test_within_edits_matches_levenshtein():
    rng = random.Random(0)
    for _ in range(2000):
        left, right = ("".join(rng.choices("ab", k=rng.randrange(7))) for _ in range(2))
        max_edits = rng.randrange(4)
        assert within_edits(left, right, max_edits) == (
            levenshtein(left, right) <= max_edits
        )
