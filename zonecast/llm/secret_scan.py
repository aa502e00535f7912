"""Incremental secret scanning with a cache of results for content-addressed blobs.

Each file version is identified by the SHA-256 of its text. The scan cache, an append-only Parquet directory,
records which rule versions have run on each blob and where they matched. A run scans one representative of each blob
with its pending rules, then joins the findings back to every path and version with that content.
New commits therefore scan only their new blobs, and adding a rule runs only that rule.

Each cache row is valid independently, so interrupted or concurrent runs at worst repeat some work.
The cache stores offsets, never the secret values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonecast.files import Folder, escape_glob
from zonecast.llm.joins import lookup_join_wide_rows
from zonecast.llm.secret_rules import RULES, SecretRule
from zonecast.llm.texts import to_list_array, flatten_lists, map_text_batches
from zonecast.scratch import materialize

REDACTED = "[REDACTED]"

_OFFSET_FIELDS = ("start", "end", "secret_start", "secret_end")
_MATCHES_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), *((name, pa.int64()) for name in _OFFSET_FIELDS)])
)
_SCAN_CACHE_SCHEMA = pa.schema(
    [
        ("blob_id", pa.binary()),
        ("rules", pa.list_(pa.string())),
        ("matches", _MATCHES_TYPE),
    ]
)


def read_scan_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """Return one row per blob scan: `blob_id`, the versions of the `rules` that were run, and their `matches`."""
    schema = from_arrow_schema(_SCAN_CACHE_SCHEMA)
    if not Folder(spark, cache_path).exists("."):
        return spark.createDataFrame(_SCAN_CACHE_SCHEMA.empty_table(), schema)
    return spark.read.schema(schema).parquet(escape_glob(cache_path))


def scan_secrets(
    docs: DataFrame,
    cache_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the scan cache and return the `keys` (e.g. path and commit) and `findings` for each row of `docs`.

    A finding has `kind`, `start`, `end`, `secret_start` and `secret_end`; offsets are in code points, end-exclusive.
    Findings are sorted by start, then by rule order. Texts are never truncated, and a null or empty text
    has no findings. Duplicate rows and rows with null keys are handled like any other row.
    """
    blob_refs = _update_scan_cache(docs, cache_path, keys, rules)
    results = _with_findings(blob_refs, blob_refs, cache_path, rules)
    return results.select(
        "place.*", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    cache_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return all rows with secrets in `text` replaced by a placeholder. Overlapping or adjacent secrets are merged."""
    blob_refs = _update_scan_cache(docs, cache_path, keys, rules)
    rows = docs.select(
        _blob_id().alias("blob_id"),
        F.xxhash64(*keys).alias("place_id"),
        F.struct("*").alias("row"),
    )
    # Nearly all texts have no findings, so avoid sending those to Python.
    redacted = F.arrow_udf(_redact, "string")(
        F.when(F.isnotnull("findings"), F.col("row.text")), "findings"
    )
    row = F.col("row").withField("text", F.coalesce(redacted, "row.text"))
    return (
        _with_findings(rows, blob_refs, cache_path, rules)
        .select(row.alias("row"))
        .select("row.*")
    )


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    if not rules:
        raise ValueError("a scan needs at least one rule")
    return F.lit([rule.version for rule in rules])


def _update_scan_cache(
    docs: DataFrame, cache_path: str, keys: Sequence[str], rules: Sequence[SecretRule]
) -> DataFrame:
    """Run and cache pending scans. Return each row's key struct (`place`), key hash (`place_id`) and `blob_id`."""
    blobs = docs.select(
        F.struct(*keys).alias("place"),
        F.xxhash64(*keys).alias("place_id"),
        _blob_id().alias("blob_id"),
        "text",
    )
    blob_refs = materialize(blobs.drop("text"))
    scan_plan = materialize(
        _plan_pending_scans(
            blob_refs, read_scan_cache(docs.sparkSession, cache_path), rules
        )
    )
    # Most rows have the same pending rules: all on the first run, none on later runs, one after a rule change.
    # Use that set as the default and look up only the overrides, so that most texts are not shuffled.
    top_rule_sets = (
        scan_plan.groupBy("due").count().orderBy(F.desc("count"), "due").take(2)
    )
    if any(row.due for row in top_rule_sets):
        default_rules = F.lit(top_rule_sets[0].due).cast("array<int>")
        overrides = scan_plan.where(F.col("due") != default_rules)
        joined = lookup_join_wide_rows(
            blobs,
            overrides,
            ["blob_id", "place_id"],
            "place_id",
            "left",
            weight="1 + size(due) / 25",
            sample=blob_refs,
        )
        pending = joined.select(
            "blob_id", "text", F.coalesce("due", default_rules).alias("due")
        ).where("size(due) > 0")

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_scan_batch(batch, rules) for batch in batches)

        scanned = map_text_batches(
            pending, scan, from_arrow_schema(_SCAN_CACHE_SCHEMA)
        ).dropDuplicates(["blob_id"])
        scanned.write.mode("append").parquet(cache_path)
    return blob_refs


def _plan_pending_scans(
    blob_refs: DataFrame, scan_cache: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the pending rule indices (`due`) per blob reference. Only a blob's representative is assigned any."""
    versions = _rule_versions(rules)
    cached_indices = F.transform(
        "rules", lambda version: F.array_position(versions, version).cast("int") - 1
    )
    cached_rules = scan_cache.groupBy("blob_id").agg(
        F.flatten(F.collect_set(cached_indices)).alias("seen")
    )
    pending_indices = F.array_except(
        F.lit(list(range(len(rules)))), F.coalesce("seen", F.array())
    )
    representatives = (
        blob_refs.groupBy("blob_id")
        .agg(F.min("place_id").alias("place_id"))
        .join(cached_rules, "blob_id", "left")
        .select("blob_id", "place_id", pending_indices.alias("due"))
    )
    refs = blob_refs.select("blob_id", "place_id").distinct()
    return refs.join(representatives, ["blob_id", "place_id"], "left").withColumn(
        "due", F.coalesce("due", F.array())
    )


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[SecretRule]) -> pa.RecordBatch:
    texts = batch["text"].fill_null("")
    pending_indices, offsets = flatten_lists(batch["due"])
    row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    matches: list[list[tuple]] = [[] for _ in range(len(batch))]
    for rule_index, rule in enumerate(rules):
        rows, version = row_indices[pending_indices == rule_index], rule.version
        # Prefilter with RE2, which runs in linear time, and extract offsets only from the texts that match.
        has_match = pc.match_substring_regex(
            texts if len(rows) == len(texts) else texts.take(rows), rule.pattern
        )
        for row in rows[has_match.to_numpy(zero_copy_only=False)]:
            matches[row] += [
                (version, *positions) for positions in rule.find(texts[row].as_py())
            ]
    rules_run = to_list_array(
        pa.array([rule.version for rule in rules]).take(pending_indices), offsets
    )
    return pa.record_batch(
        [batch["blob_id"], rules_run, pa.array(matches, _MATCHES_TYPE)],
        schema=_SCAN_CACHE_SCHEMA,
    )


def _with_findings(
    rows: DataFrame, blob_refs: DataFrame, cache_path: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Add the current rules' `findings` for each row's blob, or null if there are none."""
    versions = _rule_versions(rules)
    kinds = F.lit([rule.kind for rule in rules])

    def with_sort_key(match: Column) -> Column:
        rule_no = F.array_position(versions, match.rule).cast("int")
        return F.struct(
            match.start.alias("start"), rule_no.alias("rule_no"), match.alias("match")
        )

    def to_finding(entry: Column) -> Column:
        positions = (entry.match[name].alias(name) for name in _OFFSET_FIELDS)
        return F.struct(F.element_at(kinds, entry.rule_no).alias("kind"), *positions)

    current_matches = F.filter(
        F.transform("matches", with_sort_key), lambda entry: entry.rule_no > 0
    )
    findings = materialize(
        read_scan_cache(rows.sparkSession, cache_path)
        .select("blob_id", F.explode(current_matches).alias("entry"))
        .groupBy("blob_id")
        .agg(
            F.transform(F.sort_array(F.collect_set("entry")), to_finding).alias(
                "findings"
            )
        )
    )
    return lookup_join_wide_rows(
        rows,
        findings,
        ["blob_id"],
        "place_id",
        "left",
        weight="1 + size(findings)",
        sample=blob_refs,
    )


def _redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (span["secret_start"], span["secret_end"]) for span in spans
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], REDACTED]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    pairs = zip(texts.to_pylist(), findings.to_pylist())
    return pa.array(
        [redact_text(text, spans) if spans else None for text, spans in pairs],
        pa.string(),
    )
