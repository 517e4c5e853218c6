"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
import unicodedata

import tiktoken

from pagejury.llm.byte_bpe import ByteBpe
from pagejury.llm.merge_tree import BpeMerger
from pagejury.llm.queries import multilingual_bpe
from tests.helpers import assert_rows_equal, create_df, get_physical_plan, rows
from tests.llm.corpus import (
    assert_preserves_other_columns,
    documents,
    generate_text,
    with_clashing_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(bpe):
    options = {
        "pat_str": bpe.pattern,
        "mergeable_ranks": bpe.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark):
    characters = (chr(code_point) for code_point in range(0x20000))
    assigned_chars = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        *[
            None,
            "",
            " ",
            "It's  done;\r\n\n they'LL  \t go  ",
            "<|endoftext|>",
            "\0\x1c \x85 ﻿",
        ],
        *[
            "a" * 30_001,
            "=" * 4096,
            " " * 2000 + "x",
            generate_text(1, 60_000, "etaoinsü語"),
        ],
        "".join(
            f"a{c}1{c} {c}" for c in assigned_chars[:13_000] + assigned_chars[13_000::9]
        ),
    ]
    records = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    bpe = multilingual_bpe()
    result_df = bpe.round_trip(with_clashing_columns(documents(spark, records)))
    encode = build_tiktoken_encoder(bpe)
    encoded = [
        (id_, encode(text or ""), (text or "").encode()) for id_, text in records
    ]
    expected = [
        (id_, token_ids, len(token_ids), decoded) for id_, token_ids, decoded in encoded
    ]
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_preserves_other_columns(result_df.filter("doc_id < 5"), "token_ids")


def test_merges_leftmost_pair_on_ties_and_preserves_whole_tokens(spark):
    bpe = ByteBpe(BYTE_VOCAB | {b"aa": 256, b"xyz": 257})
    result_df = bpe.encode(documents(spark, [(1, "aaa"), (2, "xyz"), (3, "xyzaa")]))
    assert rows(result_df, "doc_id", "token_ids") == [
        (1, [256, 97]),
        (2, [257]),
        (3, [120, 121, 122, 256]),
    ]
    assert rows(bpe.round_trip(documents(spark, []))) == []


def test_merge_stacked_matches_individual_merges():
    rng = random.Random(0)
    tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    merger = BpeMerger(
        BYTE_VOCAB
        | {token: rank for rank, token in enumerate(sorted(tokens)[::-1], 256)}
    )
    pieces = [bytes(rng.choices(b"abc", k=rng.randint(1, 31))) for _ in range(500)]
    assert merger.merge_stacked(pieces, 5) == [merger.merge(piece) for piece in pieces]


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], None, [], [104, None], [-1], [256], [0xC3]]
    decoded_df = ByteBpe(BYTE_VOCAB).decode(
        create_df(spark, "id int, token_ids array<int>", enumerate(id_lists))
    )
    expected = [b"hi", None, b"", None, None, None, b"\xc3"]
    assert rows(decoded_df, "id", "decoded") == list(enumerate(expected))
