"""Tests for language identification and the toxicity chain on held-out and edge-case data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pagejury.llm import toxicity
from pagejury.llm.language_id import fit_language_model
from pagejury.llm.tables import DOCUMENTS, LABELS, read
from pagejury.llm.toxicity import fit_toxicity_chain
from pagejury.llm.words import tokenize_words
from tests.helpers import assert_rows_equal, create_df, rows, get_test_data_dir
from tests.llm.corpus import (
    assert_preserves_other_columns,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages; one of them is written in two scripts.
LANGUAGE_ALPHABETS = [
    ("aa", "abcdefgh"),
    ("bb", "efghijkl"),
    ("cc", "mnopqrst"),
    ("cc", "абвгдежз"),
]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]


def generate_multilingual_docs(first_id, count):
    doc_specs = (
        (id_, *LANGUAGE_ALPHABETS[id_ % 4]) for id_ in range(first_id, first_id + count)
    )
    return [
        (id_, generate_text(id_, 40, alphabet), lang)
        for id_, lang, alphabet in doc_specs
    ]


def generate_toxicity_data(first_id, count):
    """Yield texts with synthetic abusive words, and their labels. Insult plus threat is severe."""
    for id_ in range(first_id, first_id + count):
        insult, threat = (random.Random(f"{id_} {i}").random() < 0.3 for i in range(2))
        text = f"{'Snarfhead! ' * insult}{generate_text(id_, 30, 'abcd')}{', thwackyou' * threat}"
        yield (id_, text), (id_, int(insult), int(threat), int(insult and threat))


@pytest.fixture(scope="module")
def language_model(spark):
    invalid_docs = [(-1, None, "xx"), (-2, "1234 !", "xx"), (-3, "uvw xyz", None)]
    return fit_language_model(
        documents(spark, generate_multilingual_docs(0, 400) + invalid_docs),
        sample_per_language=50,
    )


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = map(list, zip(*generate_toxicity_data(0, 600)))
    texts += [texts[0], (None, "snarfhead"), (700, None), (701, "unlabelled")]
    labels += [
        labels[0],
        (None, 0, 0, 0),
        (1, None, None, None),
        (700, 1, 1, 1),
        (702, 1, 0, 0),
    ]
    docs_df, labels = map(
        with_clashing_columns,
        (documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)),
    )
    return fit_toxicity_chain(docs_df, labels, CATEGORIES)


def test_tokenizer_splits_on_digits_and_symbols_but_not_combining_marks():
    text = "¿Qué?\tIT'S 2nd—Größe😀café 語、हिन्दी"
    assert tokenize_words(text.encode()) == [
        "qué",
        "it",
        "s",
        "nd",
        "größe",
        "café",
        "語",
        "हिन्दी",
    ]
    assert tokenize_words(b"") == tokenize_words(b" 12 \xff!") == []


def test_identifies_language_of_held_out_texts(spark, language_model):
    assert sorted(set(language_model.languages)) == ["aa", "bb", "cc"]
    assert language_model.languages.count("cc") > 1
    result_df = language_model.identify(
        documents(spark, generate_multilingual_docs(1000, 200))
    )
    assert result_df.filter(
        "nearest_lang != lang OR lang_score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert result_df.filter("language = lang").count() > 180


def test_language_id_handles_unknown_languages_and_edge_cases(spark, language_model):
    mixed_text = (
        f"{generate_text(1, 300, 'mnopqrst')} {generate_text(2, 100_000, 'abcdefgh')}"
    )
    texts = [
        None,
        "",
        "12 + 34 😀",
        generate_text(3, 40, "щъыьэюяа"),
        mixed_text,
        mixed_text,
    ]
    docs_df = with_clashing_columns(documents(spark, zip([None, 1, 2, 3, 4, 4], texts)))
    result_df = language_model.identify(docs_df)
    expected = [(id_, "und", "und", True) for id_ in (None, 1, 2)]
    expected += [
        (3, "cc", "und", False),
        (4, "aa", "aa", False),
        (4, "aa", "aa", False),
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "nearest_lang", "language", "lang_score = 0"),
        expected,
    )
    assert_preserves_other_columns(result_df, "language")
    assert rows(language_model.identify(documents(spark, []))) == []


def test_models_fit_on_empty_tables_return_defaults(spark):
    empty_df = documents(spark, [])
    doc_df = documents(spark, [(1, "some text")])
    assert rows(
        fit_language_model(empty_df).identify(doc_df), "language", "lang_score"
    ) == [("und", 0.0)]
    chain = fit_toxicity_chain(empty_df, create_df(spark, LABEL_SCHEMA, []), CATEGORIES)
    assert rows(chain.score(doc_df), "toxicity.*") == [(0.0, 0.0, 0.0)]
    assert rows(chain.score(empty_df)) == []


def test_toxicity_chain_classifies_held_out_texts(spark, chain):
    texts, labels = zip(*generate_toxicity_data(1000, 300))
    flag_cols = ((F.col("toxicity")[name] >= 0.5).cast("int") for name in CATEGORIES)
    assert_rows_equal(
        chain.score(documents(spark, texts)).select("doc_id", *flag_cols), labels
    )
    assert (chain.models["severe"].input_weights > 0).all()


def test_toxicity_chain_scores_edge_case_texts_without_truncation(spark, chain):
    long_text = generate_text(1, 100_000, "efghijkl")
    texts = [(None, None), (1, ""), (2, long_text), (2, long_text)]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, (3, long_text + " snarfheads" * 100)])
    )
    clean_df = chain.keep_clean(docs_df, CATEGORIES)
    assert_rows_equal(clean_df.select("doc_id", "text"), texts)
    assert_preserves_other_columns(clean_df)
    scores = dict(rows(chain.score(docs_df), "doc_id", "toxicity.insult"))
    assert scores[None] == scores[1] == 0


def test_duplicate_rows_do_not_skew_training_sample(spark):
    texts, labels = map(list, zip(*generate_toxicity_data(0, 200)))
    labels, eval_df = create_df(spark, LABEL_SCHEMA, labels), documents(
        spark, texts[:20]
    )
    baseline_chain, duplicates_chain = (
        fit_toxicity_chain(
            documents(spark, records), labels, ["insult"], max_terms=50_000
        )
        for records in (texts, texts + texts[:5] * 500)
    )
    assert rows(duplicates_chain.score(eval_df), "toxicity.*") == rows(
        baseline_chain.score(eval_df), "toxicity.*"
    )


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    """Random labels can only be memorised, so they must not leak into the next model's inputs."""
    texts = [(id_, f"{generate_text(id_, 40, 'abcde')} common") for id_ in range(300)]
    labels = [
        (id_, *[random.Random(-id_ - 1000).randrange(2)] * 3) for id_ in range(300)
    ]
    calls, original_fit = [], toxicity.fit_logistic
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda *args: calls.append(args) or original_fit(*args),
    )
    docs_df = documents(spark, texts)
    labels = create_df(spark, LABEL_SCHEMA, labels)
    chain = fit_toxicity_chain(docs_df, labels, CATEGORIES[:2], max_rows=250)
    _, inputs, y_true, *_ = calls[-1]
    assert len(y_true) == 250 and ((inputs[:, 0] > 0.5) == y_true).mean() < 0.65
    correct_df = (
        chain.score(docs_df)
        .join(labels, "doc_id")
        .filter("int(toxicity.insult > 0.5) = insult")
    )
    assert correct_df.count() > 0.8 * 300


def test_toxicity_precision_and_recall_on_held_out_sample(spark):
    docs_df, labels_df = (
        read(spark, get_test_data_dir("sf0.1"), spec) for spec in (DOCUMENTS, LABELS)
    )
    train_labels_df = labels_df.filter("doc_id % 4 > 0").withColumn(
        "junk", 1 - F.col("quality")
    )
    chain = fit_toxicity_chain(docs_df, train_labels_df, ["junk", "toxic"])
    scored_df = chain.score(docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"))
    outcomes = rows(scored_df.selectExpr("toxic = 1", "toxicity.toxic >= 0.5"))
    true_positives = outcomes.count((True, True))
    assert true_positives > 10 * outcomes.count((True, False))
    assert true_positives > 20 * outcomes.count((False, True))
