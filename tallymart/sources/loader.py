"""Source loaders for a folder of Parquet tables or a catalog database."""

import hashlib
import os
from abc import ABC, abstractmethod

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_add, unix_micros, xxhash64
from pyspark.sql.types import StructField

from tallymart.functions.dates import timestamp_ntz_literal
from tallymart.sources.footers import validate_file_schemas
from tallymart.sources.schemas import (
    SCHEMAS,
    SOURCE_NAMES,
    SUBTYPE_SOURCES,
    TABLES,
    SchemaError,
    validate_schema,
)
from tallymart.storage import files


class Sources(ABC):
    """Access to the seventeen sources by name, as in `src.product` or `src["product"]`.

    Tables are loaded and validated lazily, so a job needs only the tables it reads. No data is
    dropped, trimmed or deduplicated.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a physical table or change log, unfiltered."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def check(self) -> None:
        """Eagerly validate every table, raising SchemaError for the first invalid one."""
        for name in TABLES:
            self.table(name)

    def version(self, *tables: str) -> str:
        """Return a digest that changes when the files of `tables` (default: all) change."""
        fingerprints = map(self._fingerprint, tables or TABLES)
        return hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_NAMES:
            raise KeyError(name)
        if name not in SUBTYPE_SOURCES:
            return self.table(name)
        table, columns = SUBTYPE_SOURCES[name]
        return self.table(table).where(col("kind") == name).selectExpr(*columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_NAMES:
            raise AttributeError(name)
        return self[name]

    @abstractmethod
    def _open(self, table: str) -> DataFrame:
        """Validate a table and return it with exactly its declared columns and types."""

    @abstractmethod
    def _fingerprint(self, table: str) -> str:
        """Return a fingerprint of the table's current files."""


class FolderSources(Sources):
    """Sources stored as Parquet tables in one folder, named `<table>.parquet` or `<table>`."""

    # Schema inference triggers a Spark job, so unchanged files are validated once per process.
    _checked: set[str] = set()

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        super().__init__(spark)
        self.folder = os.fspath(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the table's path, raising SchemaError if it is missing."""
        for path in (f"{self.folder}/{table}.parquet", f"{self.folder}/{table}"):
            if files.exists(self.spark, path):
                return path
        raise SchemaError(f"table {table} is missing from {self.folder}")

    def _open(self, table: str) -> DataFrame:
        path = self.path(table)
        fingerprint = files.fingerprint(self.spark, path)
        if fingerprint not in self._checked:
            validate_file_schemas(self.spark, path, table)
            self._checked.add(fingerprint)
        return (
            self.spark.read.schema(SCHEMAS[table])
            .parquet(path)
            .select(SCHEMAS[table].names)
        )

    def _fingerprint(self, table: str) -> str:
        return files.fingerprint(self.spark, self.path(table))


class CatalogSources(Sources):
    """Sources stored in a database in the session's catalog, in any storage format."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def _open(self, table: str) -> DataFrame:
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            raise SchemaError(f"table {table} is missing from {self.database}")
        df = self.spark.table(f"{self.database}.{table}")
        validate_schema(table, df.schema)
        timestamp_ltz_cols = {
            name.lower() for name, dtype in df.dtypes if dtype == "timestamp"
        }

        def cast_to_declared_type(field: StructField) -> Column:
            """Cast a column, using UTC for timestamps as Parquet does, not the session zone."""
            if field.name in timestamp_ltz_cols:
                epoch_micros = unix_micros(field.name)
                return timestamp_add(
                    "MICROSECOND", epoch_micros, timestamp_ntz_literal("1970-01-01")
                ).alias(field.name)
            return col(field.name).cast(field.dataType)

        return df.select([cast_to_declared_type(field) for field in SCHEMAS[table]])

    def _fingerprint(self, table: str) -> str:
        """Return a checksum of the table's file metadata, or of its rows if that is unavailable."""
        df = self.spark.table(f"{self.database}.{table}")
        try:
            metadata = df.metadataColumn("_metadata")
            df = df.select(
                metadata.file_path, metadata.file_modification_time
            ).distinct()
        except AnalysisException:
            df = self.table(table)
        return f"{self.database} {df.agg(F.sum(xxhash64('*').cast('decimal(20)'))).first()[0]}"


Source = str | os.PathLike | Sources


def load_sources(spark: SparkSession, source: Source) -> Sources:
    """Load sources from a folder, or return a `Sources` instance as is, so jobs accept either."""
    return source if isinstance(source, Sources) else FolderSources(spark, source)
