"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last preserve their input columns. Null and empty texts pass the filters and produce no tokens;
see the individual operators for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury.llm.jaccard_join import JaccardJoin
from pagejury.llm.line_dedup import LineDedup
from pagejury.llm.queries import SOURCE_MIX, multilingual_bpe, toxicity_chain
from pagejury.llm.tables import DOCUMENTS, read
from pagejury.scratch import pin, short_lived_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus labels.

    If the labels contain no toxic examples, all documents are kept.
    """
    return toxicity_chain(spark, sf_dir).keep_clean(docs, ["toxic"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``, dropping documents that lose every line."""
    return LineDedup().apply(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates."""
    return JaccardJoin().drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each at most three times."""
    return SOURCE_MIX.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to the original text."""
    encoded = multilingual_bpe().round_trip(docs)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *early_stages, (_, penultimate_stage), (_, final_stage) = STAGES
    docs = read(spark, sf_dir, DOCUMENTS)
    with short_lived_scratch() as materialize_output:
        for _, stage in early_stages:
            docs = pin(stage(spark, docs, sf_dir))
        docs = materialize_output(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
