"""Input table definitions and their batch and streaming readers. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from zonecast.files import Folder, escape_glob
from zonecast.session import shuffle_width
from zonecast.sizes import coalesce_if_tiny


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, flat DDL schema and constraints.

    `key` is the primary key, `limits` maps columns to their maximum length in code points, `defaults_to_now`
    names the column that defaults to the run's date or time, and `partition_by` is the partition column
    used on write.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    defaults_to_now: str | None = None
    partition_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    @property
    def id_column(self) -> str:
        """The name of the surrogate key column, for tables that have one."""
        (name,) = self.key
        return name

    @property
    def value_types(self) -> dict[str, str]:
        """The data type of each non-key column."""
        return {
            name: data_type
            for name, data_type in self.types.items()
            if name not in self.key
        }

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


ZONES = Table(
    "zones",
    "zone_id bigint, label string, country string, city string",
    key=("zone_id",),
    limits={"label": 10, "country": 150, "city": 100},
)
ZONE_INFO = Table(
    "zone_info",
    "info_id bigint, zone_id bigint, summary string, trivia string, image_url string, video_url string",
    key=("info_id",),
)
MEMBERS = Table(
    "members",
    "member_id bigint, name string, email string",
    key=("member_id",),
    limits={"name": 100, "email": 100},
)
FORECASTS = Table(
    "forecasts",
    "forecast_id bigint, zone_id bigint, conditions string, temp_c int, forecast_date date",
    key=("forecast_id",),
    limits={"conditions": 100},
    defaults_to_now="forecast_date",
    partition_by="forecast_date",
)
LOG_LINES = Table(
    "log_lines",
    "log_id bigint, message string, logged_at timestamp_ntz",
    key=("log_id",),
    defaults_to_now="logged_at",
)
# The manually maintained tables, and the full set of tables that initialize the warehouse.
SEED_TABLES = (ZONES, ZONE_INFO, MEMBERS)
STORED_TABLES = (*SEED_TABLES, FORECASTS, LOG_LINES)

# Feeds from external sources. In feeds with a `seq` column, rows with the same `seq` are duplicates.
IMPORT_LINES = Table("import_lines", "line_id bigint, dest string, fields_json string")
RESPONSES = Table(
    "responses",
    "seq bigint, zone_id bigint, run_at timestamp, body string, error string",
)
FORECAST_EDITS = Table(
    "forecast_edits",
    "seq bigint, run_at timestamp, is_delete boolean, forecast_id bigint, zone_id bigint, "
    "forecast_date date, conditions string, temp_c int",
)
NOTIFICATIONS = Table(
    "notifications",
    "seq bigint, channel string, ts timestamp, payload string",
    key=("seq",),
)
RECEIPTS = Table(
    "receipts",
    "member_id bigint, channel string, fire_at timestamp, sent_at timestamp, error string",
)
BURST_RECEIPTS = Table(
    "burst_receipts",
    "member_id bigint, channel string, started_at timestamp, sent_at timestamp, error string",
)
UPKEEP_EDITS = Table(
    "upkeep_edits",
    "seq bigint, run_at timestamp, is_delete boolean, dest string, zone_id bigint, info_id bigint, member_id bigint, "
    "set_columns array<string>, label string, country string, city string, summary string, trivia string, "
    "image_url string, video_url string, name string, email string",
)
FEED_TABLES = (
    IMPORT_LINES,
    RESPONSES,
    FORECAST_EDITS,
    NOTIFICATIONS,
    RECEIPTS,
    BURST_RECEIPTS,
    UPKEEP_EDITS,
)

# A zone has at most one forecast per day.
ZONE_DAY_KEYS = ["zone_id", "forecast_date"]

_BATCH_FILES_PER_PARTITION = 32


def stream_files(spark: SparkSession, glob: str, table: Table) -> DataFrame:
    """Stream the Parquet files that match a glob or are in folders that match it."""
    # Split a large backlog into several micro-batches so that little work is lost if the query stops.
    max_files_per_trigger = shuffle_width(spark) * _BATCH_FILES_PER_PARTITION
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # By default Spark skips files modified over a week before the newest one, which could drop files copied in late.
    return reader.option("maxFileAge", "36500d").parquet(glob)


class InputFolder:
    """A read-only folder that stores each table as `<name>.parquet`, either a single file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def has(self, table: Table) -> bool:
        """Return whether the table exists. Raises `FileNotFoundError` if the input folder itself is missing."""
        folder = Folder(self.spark, self.path)
        if not folder.exists("."):
            raise FileNotFoundError(f"the input folder {self.path} does not exist")
        return folder.exists(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        path = f"{escape_glob(self.path)}/{table.name}.parquet"
        return coalesce_if_tiny(self.spark.read.schema(table.schema).parquet(path))

    def stream(self, table: Table) -> DataFrame:
        """Stream a table's files as they arrive."""
        # The streaming source treats a plain path as a folder, whereas a glob can also match a single file.
        glob = f"{escape_glob(self.path)}/{{{table.name}.parquet}}"
        return stream_files(self.spark, glob, table)


def load_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read one table from an input folder."""
    return InputFolder(spark, path).read(table)


def load_tables(spark: SparkSession, path: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from an input folder."""
    folder = InputFolder(spark, path)
    return [folder.read(table) for table in tables]
