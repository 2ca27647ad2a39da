"""Locate and read the benefit scheme's tables in a data directory."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from almoner.functions.columns import constant
from almoner.functions.predicates import any_of, is_label, mentions
from almoner.model.spec import Table
from almoner.model.tables import (
    BENEFICIARIES,
    FILE_LINES_SCHEMA,
    LOAD_ORDER,
    REGISTER_SCHEMA,
    UPDATES_SCHEMA,
)
from almoner.sources import clustered, csv
from almoner.sources.scratch import materialize_as_parquet
from almoner.sources.storage import Location, list_committed_dirs
from almoner.sources.warehouse import CORE, RAW, Warehouse

REGISTER = "beneficiary_register"
UPDATES = "beneficiary_updates"
FILE_LINES = "beneficiary_file_lines"
# Append a table's raw layer name to get the config key for that table's file glob pattern.
FILES_SETTING_PREFIX = "spark.almoner.files."

# Sorts after any real string, so Parquet min/max statistics can rule it out.
_MISSING_COLUMN_SENTINEL = "\U0010ffff no such column"


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in a data directory, using their declared schemas.

    The directory may contain ``<table>.parquet`` tables, a warehouse built by this library, or a delivery of CSV
    files. Unless a glob pattern is configured for the table, a CSV file is treated as applicant data if its header
    has the applicant field count or its name contains no dimension name. Otherwise it belongs to the dimension in
    its name. Matching is case-insensitive.
    """

    spark: SparkSession
    folder: str

    def staged(self, table: Table) -> DataFrame:
        """Read a delivered table as string columns, applying the staging rules if it is not already staged."""
        if path := self.staged_path(table):
            return self.spark.read.schema(table.staged_schema).parquet(path)
        parsed = self.parsed_lines(table, stored=True)
        return csv.csv_stage(parsed, table.columns, csv.refused_files(parsed)).select(
            table.columns
        )

    def loadable(self, table: Table) -> DataFrame:
        """Read staged rows for a load. Raise if a file is missing a column, which would otherwise be read as nulls."""
        if path := self.staged_path(table):
            actual_columns = {name.lower() for name in self.as_delivered(table).columns}
            missing = [name for name in table.columns if name not in actual_columns]
            # Spark infers a directory's schema from a single file, so check the other files too.
            if not missing and not Location(self.spark, path).is_file():
                path, missing = _find_file_missing_columns(
                    self.spark, path, table.columns
                ) or (path, [])
            if missing:
                raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
        return self.staged(table)

    def as_delivered(self, table: Table) -> DataFrame:
        """Read a delivered table with its source columns, ignoring the declared schema."""
        if path := self.staged_path(table):
            return self.spark.read.parquet(path).drop("line_id", "file_name")
        files = self.parsed_lines(table).select("file_name").distinct().collect()
        escaped_names = [
            re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name) for (name,) in files
        ]
        return csv.read_csv_as_strings(
            self.spark, self.folder, f"{{{','.join(escaped_names)}}}"
        )

    def column_count(self, table: Table) -> int:
        """Return a staged table's column count. For CSV files, only lines with the declared count are staged."""
        return len(
            self.as_delivered(table).columns
            if self.staged_path(table)
            else table.columns
        )

    def delivery(self) -> dict[Table, DataFrame]:
        """Read all four delivered tables as string columns."""
        return {table: self.staged(table) for table in LOAD_ORDER}

    def parsed_lines(
        self, table: Table = BENEFICIARIES, stored: bool = False
    ) -> DataFrame:
        """Return the numbered, parsed lines of a table's files. Set ``stored`` to materialize them for reuse."""
        if path := self.lines_path(table):
            parsed = csv.parse_lines(
                self.spark.read.schema(FILE_LINES_SCHEMA).parquet(path),
                len(table.fields),
            )
            return materialize_as_parquet(parsed) if stored else parsed
        if not self.has_files(table):
            raise FileNotFoundError(
                f"{self.folder} holds no delivery of {table.raw_name}."
            )
        return self.parse_text(self.csv_text(self.spark.read, table), table)

    def csv_text(
        self, reader: DataFrameReader | DataStreamReader, table: Table
    ) -> DataFrame:
        """Read the CSV files matching a table's glob pattern as text, in batch or streaming mode."""
        return csv.read_text(reader, self.folder, self._csv_pattern(table))

    def parse_text(
        self, text_df: DataFrame, table: Table, ids_after: int = 0
    ) -> DataFrame:
        """Number and parse the lines from ``csv_text``, keeping only the files that belong to the table."""
        dimension_names = [
            dimension.raw_name
            for dimension in LOAD_ORDER
            if dimension is not BENEFICIARIES
        ]
        is_dimension = any_of(mentions("file_name", name) for name in dimension_names)
        is_dimension &= F.col("header_fields") != len(BENEFICIARIES.fields)
        file_filter = (
            None
            if self._named_files(table)
            else is_dimension == (table is not BENEFICIARIES)
        )
        return csv.parse_text(text_df, len(table.fields), file_filter, ids_after)

    def unread_files(self, parsed: DataFrame, table: Table) -> DataFrame:
        """Return the ``file_name`` of each entry in a CSV directory that contributed no lines, for any reason."""
        names = (
            [] if self.lines_path(table) else Location(self.spark, self.folder).names()
        )
        all_files = self.spark.tvf.explode(constant(names, "array<string>")).toDF(
            "file_name"
        )
        return (
            all_files.join(
                parsed.select("file_name").distinct(), "file_name", "left_anti"
            )
            if names
            else all_files
        )

    def loaded(self, dimension: Table) -> DataFrame | None:
        """Read a loaded dimension from the warehouse's core layer, or return ``None`` if it is not present."""
        paths = self._finished_core_tables(dimension.core_name)
        return self.spark.read.parquet(*paths) if paths else None

    def register(
        self, statuses: Sequence[str] = (), districts: Sequence[str] = ()
    ) -> DataFrame:
        """Read the typed fact table, with one row per applicant, optionally filtered by status and district.

        Filters are case-insensitive. For a clustered register, files and row groups that cannot match are skipped.
        """
        path = self.register_path()
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither {REGISTER}.parquet nor a loaded warehouse."
            )
        return read_register(self.spark, path, statuses, districts)

    def updates(self) -> DataFrame:
        """Read the update feed for the register's status columns."""
        return self.spark.read.schema(UPDATES_SCHEMA).parquet(
            f"{self.folder}/{UPDATES}.parquet"
        )

    def has_files(self, table: Table) -> bool:
        """Return whether the directory contains a table's delivered files, as CSV or as a table of raw lines."""
        csv_files = Location(self.spark, f"{self.folder}/{self._csv_pattern(table)}")
        return bool(self.lines_path(table)) or csv_files.has_matches()

    def staged_path(self, table: Table) -> str | None:
        """Return the path to a table's staged data, or ``None`` if there is none."""
        return self._first_existing(
            f"{table.source_name}.parquet", f"{RAW}/{table.raw_name}"
        )

    def lines_path(self, table: Table) -> str | None:
        """Return the path to a table's raw lines stored as Parquet, or ``None`` if there are none."""
        return (
            self._first_existing(f"{FILE_LINES}.parquet")
            if table is BENEFICIARIES
            else None
        )

    def register_path(self) -> str | None:
        """Return the register's path, or ``None``. For a warehouse, use the location logged by the latest job."""
        if path := self._first_existing(f"{REGISTER}.parquet"):
            return path
        warehouse = Warehouse(self.spark, self.folder)
        if log_entry := warehouse.current_register():
            return warehouse.path(CORE, log_entry["table"])
        committed_paths = self._finished_core_tables(
            BENEFICIARIES.core_name, f"{REGISTER}/version-*"
        )
        return committed_paths[-1] if committed_paths else None

    def _named_files(self, table: Table) -> str | None:
        return self.spark.conf.get(FILES_SETTING_PREFIX + table.raw_name, None)

    def _csv_pattern(self, table: Table) -> str:
        pattern = "*.csv" if table is BENEFICIARIES else f"*{table.raw_name}*.csv"
        case_insensitive_pattern = "".join(
            f"[{char}{char.upper()}]" if char.isalpha() else char for char in pattern
        )
        return self._named_files(table) or case_insensitive_pattern

    def _first_existing(self, *names: str) -> str | None:
        paths = (f"{self.folder}/{name}" for name in names)
        return next(
            (path for path in paths if Location(self.spark, path).exists()), None
        )

    def _finished_core_tables(self, *patterns: str) -> list[str]:
        return [
            path
            for glob in patterns
            for path in list_committed_dirs(self.spark, f"{self.folder}/{CORE}/{glob}")
        ]


def _find_file_missing_columns(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> tuple[str, list[str]] | None:
    """Find a non-empty Parquet file missing any of the string columns, and return its path and the missing columns.

    Only the footer is read for files that have every column.
    """
    # The Parquet reader substitutes this default for columns that are missing from a file.
    metadata = {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    schema = StructType(
        [StructField(name, StringType(), metadata=metadata) for name in columns]
    )
    invalid = (
        spark.read.schema(schema)
        .parquet(folder)
        .where(any_of(F.col(name) == _MISSING_COLUMN_SENTINEL for name in columns))
    )
    row = invalid.select("_metadata.file_path", *columns).first()
    return row and (
        row["file_path"],
        [name for name in columns if row[name] == _MISSING_COLUMN_SENTINEL],
    )


def read_register(
    spark: SparkSession,
    path: str,
    statuses: Sequence[str] = (),
    districts: Sequence[str] = (),
) -> DataFrame:
    """Read the register at ``path``, optionally filtered by status and district."""
    if path.endswith(f"/{CORE}/{clustered.CLUSTERED}"):
        clustered_register = spark.read.schema(
            f"{REGISTER_SCHEMA}, {clustered.KEYS_SCHEMA}"
        ).parquet(path)
        return clustered.filter_by_clustering_keys(
            clustered_register, statuses, districts
        )
    register = spark.read.schema(REGISTER_SCHEMA).parquet(path)
    for column, labels in (("application_status", statuses), ("district", districts)):
        register = register.where(is_label(column, *labels)) if labels else register
    return register
