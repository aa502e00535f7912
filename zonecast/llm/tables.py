"""Corpus table definitions and tokenizer file lookup."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from zonecast.sizes import repartition_if_underpartitioned
from zonecast.sources.tables import Table, load_table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
PAGES = Table("pages", "page_id bigint, url string, html string")


def load_texts(
    spark: SparkSession, data_dir: str, table: Table = DOCUMENTS
) -> DataFrame:
    """Load a table for parsing or tokenization, repartitioning so that even a single file uses all cores."""
    return repartition_if_underpartitioned(
        load_table(spark, data_dir, table), table.columns[0]
    )


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
