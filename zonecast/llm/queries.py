"""Predefined queries that run each operator with production settings on a full table in the input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import packing, quality, sentence_pieces, sharding, top_k
from zonecast.llm.jaccard_join import count_links
from zonecast.llm.lexicon_training import learn_lexicon
from zonecast.llm.licenses import scan_licenses
from zonecast.llm.main_text import main_text, auto_label_pages, train_extractor
from zonecast.llm.secret_rules import BASE_RULES
from zonecast.llm.secret_scan import scan_secrets
from zonecast.llm.tables import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    load_texts,
    tokenizer_file,
)
from zonecast.llm.toxicity import Lexicon, toxicity_score
from zonecast.scratch import materialize, new_checkpoint_path
from zonecast.sources.tables import load_table, load_tables

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
DOCUMENT_END_ID = 1
N_SHARDS = 256


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th vector, with vectors quantized to steps of 1/64."""
    vectors = top_k.quantize_vectors(
        load_table(spark, data_dir, EMBEDDINGS), "vec_id", "embedding", scale=64
    )
    return top_k.top_k(vectors.filter("id % 20 = 0"), vectors, k=20).withColumnRenamed(
        "id", "vec_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule results, its base and standard policy outcomes, and the decisive rules."""
    bits = F.col("failure_bits")
    results = _materialize_rule_results(spark, data_dir).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(bits)
    )
    return quality.apply_policy(results).withColumn(
        "decisive_bits", quality.STANDARD_POLICY.decisive_bits(bits)
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy version and rule, count the documents and words that removing only that rule would recover."""
    return quality.compute_rule_ablations(_materialize_rule_results(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingle Jaccard similarity >= 0.8)."""
    return count_links(load_texts(spark, data_dir))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token IDs and decoded text."""
    round_trip = sentence_pieces.encode_and_decode("text", tokenizer_file(PIECE_MODEL))
    return (
        load_texts(spark, data_dir)
        .select("doc_id", round_trip.alias("pieces"))
        .selectExpr(
            "doc_id",
            "bigint(size(pieces.ids)) AS n_tokens",
            "sha2(concat_ws(' ', CAST(pieces.ids AS array<string>)), 256) AS ids_sha256",
            "sha2(pieces.decoded, 256) AS decoded_sha256",
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (one of 256) and text size in bytes."""
    table = sharding.ShardTable.fill(range(N_SHARDS))
    sharded = sharding.assign_shards(
        load_table(spark, data_dir, DOCUMENTS), ["doc_id"], table
    )
    return sharded.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per piece, with its token IDs and their checksum."""
    pieces = packing.explode_pieces(
        packing.pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), DOCUMENT_END_ID)
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return training_pieces(load_texts(spark, data_dir)).drop("tokens")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model whose training data includes pages auto-labeled from their markup."""
    model = train_extractor(auto_label_pages(load_table(spark, data_dir, PAGES)))
    texts = load_texts(spark, data_dir, PAGES).select(
        "page_id", "url", main_text("html", model).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.concat_ws(",", spans)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        load_table(spark, data_dir, DOCUMENTS),
        new_checkpoint_path(spark, "secret-ledger"),
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their best coverage, and the matches as `license:start:end`."""
    return scan_licenses(load_table(spark, data_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "concat_ws(',', licenses) AS licenses",
        "coverage",
        "concat_ws(',', transform(matches, found -> concat_ws(':', found.license, found.start, found.end))) AS spans",
    )


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labeled documents, excluding the 20% holdout set."""
    docs, labels = load_tables(spark, data_dir, DOCUMENTS, LABELS)
    return learn_lexicon(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    score = toxicity_score("text", corpus_lexicon(spark, data_dir))
    scored = load_texts(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def _materialize_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(quality.evaluate_rules(load_texts(spark, data_dir)))


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 5 = 0")
