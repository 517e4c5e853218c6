"""Table schemas for a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagejury.schemas import TableSpec
from pagejury.sources.warehouse import Warehouse

DOCUMENTS = TableSpec(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = TableSpec("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = TableSpec("embeddings", "vec_id bigint, embedding array<float>, label int")
PAGES = TableSpec("pages", "page_id bigint, url string, html string")


def read(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return Warehouse(spark, data_dir).read(spec)
