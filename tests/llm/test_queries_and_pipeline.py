"""Tests for the corpus queries on the sample tables and for each pipeline stage."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagejury.llm import queries, queries_sql
from pagejury.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES, read
from pagejury.scratch import pin
from tests.helpers import create_arrow_table, assert_rows_equal, rows, get_test_data_dir
from tests.llm.corpus import (
    assert_preserves_other_columns,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_byte_bpe import build_tiktoken_encoder
from tests.llm.test_substring_dedup import brute_force_dedup

# Expected row count of each query on the edge-case corpus below.
EDGE_CASE_ROW_COUNTS = {
    "document_languages": 9,
    "embedding_duplicates": 7,
    "source_mix": 9,
    "toxicity_scores": 9,
    "warc_round_trip": 5,
    "near_duplicate_documents": 9,
    "repeated_substrings": 9,
    "nearest_sign_codes": 2,
    "token_round_trip": 9,
    "deduplicated_lines": 9,
}


@pytest.fixture(scope="module")
def sample():
    return get_test_data_dir("sf0.01")


def write_corpus(data_dir, docs=(), labels=(), vectors=(), pages=()):
    docs = [dict(zip(DOCUMENTS.columns, record)) for record in docs]
    tables = (DOCUMENTS, docs), (LABELS, labels), (EMBEDDINGS, vectors), (PAGES, pages)
    for spec, records in tables:
        pq.write_table(
            create_arrow_table(spec, records), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "near_duplicate_documents", "nearest_sign_codes"]
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for spec in (DOCUMENTS, EMBEDDINGS, PAGES):
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{sample}/{spec.name}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, sample)
    assert result.columns == expected.column_names
    assert_rows_equal(result, list(zip(*expected.to_pydict().values())))


@pytest.mark.parametrize("name", EDGE_CASE_ROW_COUNTS)
def test_query_on_empty_tables(spark, tmp_path, name):
    assert rows(getattr(queries, name)(spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize(("name", "count"), EDGE_CASE_ROW_COUNTS.items())
def test_query_on_edge_case_rows(spark, tmp_path, name, count):
    docs = [
        (None,),
        (2, None, "en"),
        (3, ""),
        (4, " \r\n\0"),
        (5, "😀" * 3000, "de", ""),
    ]
    docs += [
        (-6, "ab " * 20_000, "en"),
        (2**63 - 1, "x"),
        *[(7, generate_text(7, 200), "en", "web")] * 2,
    ]
    labels = [
        (None, 1, 1),
        (2, 0, 1),
        (3, None, None),
        (7, 1, 0),
        (7, 1, 0),
        (99, 0, 1),
    ]
    vectors = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (None, [1.0, 2.0]), (1, [0.0, 0.0])]
    vectors += [(100, None), (200, []), (300, [None, math.nan])]
    pages = [
        (None, None, None),
        (1, "a b\r\n", ""),
        *[(2, "u", "é" * 600)] * 2,
        (3, "", "é" * 600),
    ]
    data_dir = write_corpus(
        tmp_path, docs, labels, [(*vector, None) for vector in vectors], pages
    )
    assert len(getattr(queries, name)(spark, data_dir).collect()) == count


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    predictions = queries.document_languages(spark, sample).join(
        read(spark, sample, DOCUMENTS), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.93
    )


def test_repeated_substrings_match_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    records = rows(read(spark, data_dir, DOCUMENTS), "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in records}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_dedup(records, 400)
    ]
    assert_rows_equal(queries.repeated_substrings(spark, data_dir), expected)


def test_token_digests_match_tiktoken(spark, sample):
    encode = build_tiktoken_encoder(queries.multilingual_bpe())
    expected = []
    for doc_id, text in rows(read(spark, sample, DOCUMENTS), "doc_id", "text"):
        ids = encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, sample), expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # "snarfhead" is a synthetic stand-in for a toxic word.
    toxic = [
        (id_, f"{generate_text(id_, 30)} snarfhead", "en", "big") for id_ in range(20)
    ]
    clean = [
        (id_, f"the site's footer\n{generate_text(id_, 80)}", "en", "big")
        for id_ in range(20, 80)
    ]
    duplicates = [
        (80, clean[0][1], "en", "big"),
        (81, replace_random_words(generate_text(21, 80), 0, 1), "en", "big"),
    ]
    edge_cases = [
        (90, None),
        (91, ""),
        (None, "no id"),
        (92, generate_text(92, 50)),
        (92, generate_text(92, 50)),
    ]
    labels = [(id_, 1, int(id_ < 20)) for id_ in range(5, 70)]
    data_dir = write_corpus(tmp_path, toxic + clean + duplicates + edge_cases, labels)
    docs, id_counts = with_clashing_columns(read(spark, data_dir, DOCUMENTS)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, pin(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        id_counts[name] = Counter(id_ for (id_,) in rows(docs, "doc_id"))
    assert id_counts["toxicity"] == Counter([*range(20, 82), 90, 91, None, 92, 92])
    assert id_counts["line_dedup"] == id_counts["toxicity"] - Counter([80])
    assert id_counts["ngram_jaccard_join"] == id_counts["line_dedup"] - Counter(
        [81, 92]
    )
    assert id_counts["mix_sources"][92] == 3 and len(id_counts["mix_sources"]) < len(
        id_counts["ngram_jaccard_join"]
    )
    assert docs.filter(
        "doc_id != 20 AND text LIKE '%footer%' OR n_chars != length(text)"
    ).isEmpty()
    assert_preserves_other_columns(docs)
    tokens = corpus_pipeline.run(spark, data_dir)
    assert rows(tokens) == rows(corpus_pipeline.tokenize(spark, docs, data_dir))
    assert set(rows(tokens, "decodes_to_text")) == {(True,)}


def test_pipeline_on_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
