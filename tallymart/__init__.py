"""Sales analytics on Spark: a star schema, business reports and the jobs that refresh them."""

from tallymart.session import build_session
from tallymart.sources import CatalogSources, Sources, load_sources

__all__ = ["CatalogSources", "Sources", "build_session", "load_sources"]
