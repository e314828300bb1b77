"""Schemas and validated loading for the order database extract."""

from tallymart.sources.loader import (
    CatalogSources,
    FolderSources,
    Source,
    Sources,
    load_sources,
)
from tallymart.sources.schemas import ORDER_TABLES, SOURCE_NAMES, TABLES, SchemaError

__all__ = [
    "ORDER_TABLES",
    "SOURCE_NAMES",
    "TABLES",
    "CatalogSources",
    "FolderSources",
    "SchemaError",
    "Source",
    "Sources",
    "load_sources",
]
