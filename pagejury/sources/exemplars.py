"""Reader for manually labeled examples stored in YAML files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession

from pagejury.schemas import EXEMPLARS


def read_exemplars(
    spark: SparkSession, path: str, section: str = "people"
) -> DataFrame:
    """Read ``title`` and ``label`` from YAML files whose ``section`` maps labels to title lists."""

    def parse_yaml(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["value"].to_pylist():
                # BaseLoader keeps titles such as 1984 or No as strings.
                document = yaml.load(text, yaml.BaseLoader) or {}
                for label, titles in document.get(section, {}).items():
                    if titles:
                        yield pa.record_batch(
                            {"title": titles, "label": [label] * len(titles)}
                        )

    return spark.read.text(path, wholetext=True).mapInArrow(parse_yaml, EXEMPLARS.ddl)
