"""Small synthetic test corpora and brute-force reference implementations."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pagejury.llm.tables import DOCUMENTS
from tests.helpers import create_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key Key_ result fields count size copies node digest block emptied language toxicity "
    "token_ids kept_text kept_bytes component_id a.b"
).split()


def generate_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"z{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, records):
    """Create a documents DataFrame from tuples of id, text and optionally language and source."""
    return create_df(
        spark, DOCUMENTS, [dict(zip(DOCUMENTS.columns, record)) for record in records]
    )


def with_clashing_columns(rows):
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_other_columns(df, *output_cols):
    """Assert that each conflicting column appears once and is unchanged unless in ``output_cols``."""
    assert all(df.columns.count(name) == 1 for name in CONFLICTING_COLUMN_NAMES)
    for row in df.collect():
        assert {
            row[name] for name in CONFLICTING_COLUMN_NAMES if name not in output_cols
        } == {"mine"}


def brute_force_connected_components(ids, is_linked):
    """Return each row's degree and minimum reachable id. ``is_linked`` takes two row indices."""
    nodes = range(len(ids))
    neighbors = [
        [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    ]
    component_ids = {}
    for start in sorted(nodes, key=lambda node: (ids[node] is None, ids[node])):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[start]
                stack += neighbors[node]
    return [(len(neighbors[node]), component_ids[node]) for node in nodes]
