"""HTML document storage. Each document is a directory of part files to be concatenated in name order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.files import escape_glob
from zonecast.relational.numbering import SortKeys
from zonecast.session import shuffle_width

_PIECES_PER_FILE = 200_000
_CHUNK_BYTES = 1 << 20


def write_documents(
    pieces: DataFrame,
    order_by: SortKeys,
    folder: str,
    key: str = "report_date",
    in_ranges: bool = False,
) -> None:
    """Write one document per `key` from non-null HTML fragments. Tasks write ranges of a document in parallel.

    `in_ranges` skips the shuffle, so consecutive partitions must already hold consecutive ranges of each document.
    """
    sorted_df = (
        pieces.sortWithinPartitions(key, *order_by)
        if in_ranges
        else pieces.orderBy(key, *order_by)
    )
    # The text writer requires a line separator. Every fragment ends in ">", so strip it and use it as the separator.
    (
        sorted_df.selectExpr(key, "left(html, length(html) - 1)")
        .write.partitionBy(key)
        .option("maxRecordsPerFile", _PIECES_PER_FILE)
        .text(folder, lineSep=">")
    )


def document_files(
    spark: SparkSession, folder: str, key: str = "report_date"
) -> DataFrame:
    """List each stored document's `key` as a string and the ordered URIs of its `files`, without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(folder))
        .selectExpr(
            f"regexp_extract(path, '{key}=([^/]+)/[^/]+$') AS {key}",
            "int(regexp_extract(path, '/part-([0-9]+)-[^/]+$')) AS task_no",
            "int(regexp_extract(path, 'c([0-9]+)[.]txt$')) AS file_no",
            "_metadata.file_path AS uri",
        )
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(task_no, file_no, uri))).uri AS files"
            )
        )
    )


def read_chunks(files: Iterable[str]) -> Iterator[bytes]:
    """Yield a document's bytes in order, in 1 MiB chunks. Runs on executors, where PyArrow needs storage access."""
    for uri in files:
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_input_stream(path) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the `body_md5` of each day's stored document.

    MD5 cannot be computed in parts and combined, so a single task streams and hashes all of a document's files.
    Only file names are shuffled, and different documents are hashed in parallel.
    """
    documents = document_files(spark, folder).repartition(shuffle_width(spark))
    digest = F.arrow_udf(_compute_digests, "string")("files")
    return documents.select(F.col("report_date").cast("date"), digest.alias("body_md5"))


def _compute_digests(documents: pa.Array) -> pa.Array:
    digests = []
    for files in documents.to_pylist():
        digests.append(hashlib.md5(usedforsecurity=False))
        for chunk in read_chunks(files):
            digests[-1].update(chunk)
    return pa.array([digest.hexdigest() for digest in digests], pa.string())
