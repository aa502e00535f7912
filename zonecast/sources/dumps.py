"""CSV table dumps in the database export dialect, where an unquoted empty field is null."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zonecast.files import escape_glob
from zonecast.sources.tables import Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so keep them small.
_ROWS_PER_FILE = 1_000_000


def write_dump(df: DataFrame, folder: str, table: Table) -> None:
    """Write a table to `<folder>/<name>.csv`, which must not exist yet."""
    writer = df.select(table.columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(f"{folder}/{table.name}.csv")


def read_dump(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<name>.csv` with the table's schema, failing on a header mismatch or malformed row."""
    # Spark also reads quoted strings equal to `nullValue` as null, so use a sentinel that cannot occur in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex, enforceSchema=False
    )
    return reader.csv(
        f"{escape_glob(folder)}/{table.name}.csv", schema=table.schema, mode="FAILFAST"
    )
