"""Unit tests for column expressions using hand-picked inputs."""

from __future__ import annotations

import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.functions import filenames, text
from pagejury.functions.amounts import exact_sum, negate_amount
from pagejury.functions.hashing import surrogate_id
from pagejury.functions.prompts import render_context
from pagejury.functions.verdicts import render_verdict
from pagejury.functions.wikitext import link_targets
from pagejury.operators.replies import check_replies
from tests.helpers import answer, create_df, make_reply, rows, tokens, verdict

MAX_DECIMAL_38 = 10**38 - 1


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows(df, "value", column_fn(F.col("value"))))


def test_parses_month_from_filename(spark):
    expected = {
        "pageviews-202401-user.bz2": date(2024, 1, 1),
        "pageviews-20241299-user.csv": date(2024, 12, 1),
        "pageviews-202413-user.bz2": None,
        "pageviews-202400-user.bz2": None,
        "pageviews-099912-user.bz2": date(999, 12, 1),
        "pageviews-+20401-user.bz2": None,
        "pageviews-20241 -user.bz2": None,
        "pageviews-20241-user.bz2": None,
        "pageviews-202401-user.bz2.tmp": None,
        "pageviews-202401-user.bz2\n": None,
        "pageviews-202401-userxbz2": None,
        "notes.txt": None,
    }

    def parse_by_regex(filename):
        return filenames.month_start(filenames.extract_date_stamp(filename))

    def parse_by_position(_):
        return F.when(
            filenames.is_monthly_filename("value"),
            filenames.month_from_filename("value"),
        )

    assert (
        evaluate(spark, parse_by_regex, expected)
        == evaluate(spark, parse_by_position, expected)
        == expected
    )


def test_canonical_key_omits_date(spark):
    expected = {
        "/a-b/wiki-20240101-pages-index.txt": "wiki-pages-index.txt",
        "a-b.txt": None,
        "--": "-",
    }
    assert evaluate(spark, filenames.canonical_key, expected) == expected


def test_title_decoding_matches_python(spark):
    titles = [b"A\xffB", b"A\xe2\x82B", b"\xed\xa0\x80", "É_🎻".encode(), b""]
    expected = {raw: raw.decode(errors="replace") for raw in titles}
    assert evaluate(spark, text.decode_title, titles, "binary") == expected


def test_length_counts_code_points(spark):
    assert evaluate(spark, text.body_length, ["é🎻 ", ""]) == {"é🎻 ": 3, "": 0}


def test_link_targets_strips_label_and_section(spark):
    expected = {
        "[[A|b]] [[A#c]] [[ B ]] [[[C]]] [[D[e]]] [[F|[[G]]]] [[H": [
            "A",
            " B ",
            "C",
            "G",
        ]
    }
    assert evaluate(spark, link_targets, expected) == expected


def test_context_always_includes_news_heading(spark):
    records = [("A", "B", []), ("C", "", ["x", "", "y"])]
    df = create_df(spark, "title string, body string, news array<string>", records)
    assert rows(df, render_context("title", "body", "news")) == [
        ("A\n\nB\n\n# Recent News:\n",),
        ("C\n\n\n\n# Recent News:\nx\n\ny",),
    ]


def test_surrogate_ids_are_distinct_uuids(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("x", "yz"), ("xy", "z"), ("x", None), (None, "x")],
    )
    ids = {value for (value,) in rows(df, surrogate_id("a", "b"))}
    assert len(ids) == 4
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 3
        for value in ids
    )


def test_render_verdict_includes_penance_only_when_flagged(spark):
    verdicts = [
        verdict("A %s", confidence=0.125, penance=""),
        verdict("B", confidence=0.995),
        verdict("C", canceled=None, confidence=None, rationale=None, penance="x"),
    ]
    assert rows(create_df(spark, schemas.VERDICTS, verdicts), render_verdict()) == [
        ("A %s: Canceled (confidence: 0.13)\nRationale: stored\nPenance: \n\n",),
        ("B: Canceled (confidence: 1.00)\nRationale: stored\n\n",),
        ("C: Not Canceled (confidence: N/A)\nRationale: N/A\n\n",),
    ]


def test_exact_sum_handles_intermediate_overflow(spark):
    groups = [
        [MAX_DECIMAL_38],
        [MAX_DECIMAL_38, 1],
        [-MAX_DECIMAL_38, -1],
        [MAX_DECIMAL_38, MAX_DECIMAL_38, -MAX_DECIMAL_38],
        [MAX_DECIMAL_38] * 30 + [-MAX_DECIMAL_38] * 30 + [5],
        [9 * 10**37, 10**37, -1],
        [-9 * 10**37, -(10**37), 1],
        [9 * 10**37, 10**37 + 3 * 10**24] + [-(10**24)] * 4,
        [10**24, 10**24 + 1, -3],
        [12345678901234567890123456789012345678, -1],
    ]
    records = [
        (key, Decimal(value)) for key, values in enumerate(groups) for value in values
    ]
    df = create_df(spark, "key int, a decimal(38,0)", records)
    sums_df = df.groupBy("key").agg(
        F.expr(exact_sum("a")), F.expr(exact_sum(negate_amount("a")))
    )
    assert rows(sums_df.toDF("key", "plus", "minus")) == [
        (
            (key, total, -total)
            if abs(total := sum(values)) <= MAX_DECIMAL_38
            else (key, None, None)
        )
        for key, values in enumerate(groups)
    ]


def test_replies_are_validated_strictly(spark):
    # All of these replies are synthetic, and most are intentionally malformed.
    valid = answer()
    contents_by_status = {
        "valid": [
            valid,
            f" \n{valid}\t",
            answer(penance=None),
            valid[:-1] + ', "notes": {"is_toxic": 3, "is_toxic": 4}, "_end": [1]}',
            '{"is_toxic": 0, ' + valid[1:],
        ],
        "bad_json": [
            *(None, "", "null", "5", '"text"', f"[{valid}]", f"```json\n{valid}\n```"),
            *(
                valid[:-1],
                valid + valid,
                f"{valid},{valid}",
                valid + " ok",
                valid + "]}",
                valid + ",",
            ),
            *(valid.replace('"', "'"), valid[:-1] + ",}", valid[:-1] + ', "x": NaN}'),
            *(
                valid.replace("why", "a\nb"),
                valid.replace("why", "\\q"),
                valid + ',{"_end":"0"}]}',
            ),
        ],
        "bad_fields": [
            *(answer("true"), answer(1), answer(revocable=None), answer(rationale=5)),
            *(answer(rationale=None), answer(penance=False), answer(penance=["x"])),
            *("{}", valid.replace("penance", "Penance"), f'{{"answer": {valid}}}'),
        ],
    }
    expected = {
        content: status
        for status, contents in contents_by_status.items()
        for content in contents
    }
    replies = [
        make_reply(reply_id, content=content)
        for reply_id, content in enumerate(expected)
    ]
    checked_df = check_replies(create_df(spark, schemas.MODEL_REPLIES, replies))
    assert dict(rows(checked_df, "content", "status")) == expected


def test_parsed_fields_are_populated_only_for_valid_replies(spark):
    replies = [
        make_reply(1, content=answer(False, True, 'é "🎻"\n', "null")),
        make_reply(2, error=""),
        make_reply(3, logprobs=tokens(count=6)),
        make_reply(4, logprobs=None),
        make_reply(5, logprobs=[None] * 8),
    ]
    checked_df = check_replies(create_df(spark, schemas.MODEL_REPLIES, replies))
    assert rows(
        checked_df, "reply_id", "status", "rationale", "penance", "confidence"
    ) == [
        (1, "valid", 'é "🎻"\n', "null", pytest.approx(0.8)),
        (2, "call_failed", None, None, None),
        *((reply_id, "no_confidence", None, None, None) for reply_id in (3, 4, 5)),
    ]
