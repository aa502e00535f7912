"""Small synthetic texts and DataFrames for the corpus tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

_SYLLABLES = "ba ce di fo gu ha je ki mo nu pa re si to vu za".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic pseudo-language text. Texts from different seeds rarely share word n-grams."""
    random = Random(seed)
    return " ".join(
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(n_words)
    )


# Edge cases for text processing, including deliberately corrupted input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces \n\n and a wide 　 one \x1c\x85 ",
    "a a a a a a a a a a a a",
    "line\nline\n line\n\n\nline\r\nline",
    "é é 漢字かな 🙂🙂 \x00 � ▁mark ▁▁ İß",
    "it's <s> </s> <0x41> <|endoftext|> we'll. Go,on!? 3.14\n'd" + " " * 40 + "end",
    "#*$%&|<> " * 12,
    "x" * 30_000,
    generate_text(0, 40_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with constant extra columns for testing name collisions."""
    docs = frame(spark, "doc_id bigint, text string", rows).coalesce(2)
    return docs.withColumns({name: F.lit("extra") for name in extra_columns})
