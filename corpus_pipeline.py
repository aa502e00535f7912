"""Build training sequences from raw documents: quality and toxicity filters, deduplication, redaction, packing.

Every stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. The cheap filters run first
to reduce the similarity join's input. Secrets are redacted after it so that redaction markers do not inflate similarity.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.jaccard_join import deduplicate_by_class
from zonecast.llm.quality import filter_by_quality
from zonecast.llm.queries import corpus_lexicon, training_pieces
from zonecast.llm.secret_scan import REDACTED, redact_secrets
from zonecast.llm.tables import DOCUMENTS, load_texts
from zonecast.llm.toxicity import drop_toxic_documents
from zonecast.scratch import materialize, new_checkpoint_path
from zonecast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the default quality policy. Null and empty texts are dropped."""
    return filter_by_quality(docs.select(DOCUMENTS.columns))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, using the lexicon trained on the labels in `sf_dir`."""
    return drop_toxic_documents(
        docs.select(DOCUMENTS.columns), corpus_lexicon(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return deduplicate_by_class(docs.select(DOCUMENTS.columns))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for texts containing a redaction marker. No rows are dropped."""
    redacted_df = redact_secrets(
        docs.select(DOCUMENTS.columns), new_checkpoint_path(spark, "secret-ledger")
    )
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning each piece's token ids and position in a training sequence."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = load_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "inputs", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.out)


if __name__ == "__main__":
    main()
