"""Run each operator on its full table with default settings, as ``query(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury.llm.byte_bpe import ByteBpe
from pagejury.llm.embedding_dedup import EmbeddingDedup
from pagejury.llm.frames import utf8_bytes
from pagejury.llm.hamming_search import nearest_codes, sign_code
from pagejury.llm.jaccard_join import JaccardJoin
from pagejury.llm.language_id import fit_language_model
from pagejury.llm.line_dedup import LineDedup
from pagejury.llm.mixing import SourceMixture, cycling_weights
from pagejury.llm.substring_dedup import SubstringDedup
from pagejury.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES, read
from pagejury.llm.toxicity import THRESHOLD, ToxicityChain, fit_toxicity_chain
from pagejury.llm.warc import WarcArchive
from pagejury.scratch import create_scratch_folder

SOURCE_MIX = SourceMixture(cycling_weights([1, 2, 3]), share=1.0, max_epochs=3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_EVERY = 100


def toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train a classifier chain on the corpus labels: ``junk`` (low quality), then ``toxic``."""
    labels = read(spark, data_dir, LABELS).withColumn("junk", 1 - F.col("quality"))
    return fit_toxicity_chain(
        read(spark, data_dir, DOCUMENTS), labels, ["junk", "toxic"]
    )


def multilingual_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return ByteBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training.

    ``lang_pred`` is the nearest language, even if the text is ``rejected`` as too far from it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, data_dir, DOCUMENTS).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return model.identify(docs).select(
        "doc_id",
        "held_out",
        F.col("nearest_lang").alias("lang_pred"),
        F.col("lang_score").alias("score"),
        (F.col("language") != F.col("nearest_lang")).alias("rejected"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings and identify the one to keep in each group."""
    return EmbeddingDedup().groups(read(spark, data_dir, EMBEDDINGS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    plan = SOURCE_MIX.plan(read(spark, data_dir, DOCUMENTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the classifier chain's probabilities."""
    scored = toxicity_chain(spark, data_dir).score(read(spark, data_dir, DOCUMENTS))
    return scored.select(
        "doc_id",
        (F.col("toxicity.toxic") >= THRESHOLD).alias("toxic"),
        F.col("toxicity.toxic").alias("toxic_score"),
        F.col("toxicity.junk").alias("junk_score"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``out_dir`` or a scratch folder; report the records read back."""
    archive = WarcArchive(spark, out_dir or create_scratch_folder(spark, "warc"))
    archive.write(read(spark, data_dir, PAGES))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return archive.audit().select(*columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return JaccardJoin().groups(read(spark, data_dir, DOCUMENTS))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate substring statistics and a digest of the remaining bytes."""
    byte_count = F.length(utf8_bytes("text")).cast("long")
    return (
        SubstringDedup()
        .annotate(read(spark, data_dir, DOCUMENTS))
        .select(
            "doc_id",
            byte_count.alias("n_bytes"),
            (byte_count - F.length("kept_bytes")).alias("n_removed"),
            F.size("removed_spans").cast("long").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth id by Hamming distance on sign bits."""
    encoded = read(spark, data_dir, EMBEDDINGS).withColumn(
        "code", sign_code(F.col("embedding"))
    )
    return nearest_codes(encoded.filter(F.col("vec_id") % QUERY_EVERY == 0), encoded)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return (
        multilingual_bpe()
        .round_trip(read(spark, data_dir, DOCUMENTS))
        .select(
            "doc_id",
            "n_tokens",
            F.expr(
                "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256"
            ),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from the documents, keeping the first occurrence."""
    annotated = LineDedup().annotate(read(spark, data_dir, DOCUMENTS))
    removed_count = F.size("removed_lines").cast("long").alias("n_removed")
    return annotated.select("doc_id", removed_count, "removed_lines", "kept_text")
