"""Product dimension with stable surrogate keys, so foreign keys in stored facts stay valid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymart.conventions import FIRST_PRODUCT_KEY
from tallymart.functions.dates import timestamp_ntz_literal
from tallymart.model.dimensions import build_product_versions, with_product_key
from tallymart.operators.joins import null_safe_join
from tallymart.sources import Source, load_sources
from tallymart.storage.loads import AppendTable
from tallymart.storage.tables import new_scratch_folder

PRODUCT_TABLES = ("product", "product_cost_history", "code_list")
SCHEMA = """
    product_key bigint, product_id bigint, version_start timestamp_ntz, sku string, product string,
    standard_cost decimal(19,4), subcategory string, load_number int
"""


class StableProductDimension:
    """Product versions stored at `path`. New surrogate keys continue from the current maximum."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, SCHEMA)

    def apply(self, load_number: int, versions: DataFrame, origin: str = "") -> None:
        """Append rows from `build_product_versions` whose (product_id, version_start) is new."""
        if self.table.has(load_number, origin):
            return
        existing_versions = self.table.read()
        max_key = existing_versions.agg(F.max("product_key")).first()[0]
        new_versions = null_safe_join(
            versions, existing_versions, ["product_id", "version_start"], "anti"
        )
        keyed_versions = with_product_key(
            new_versions, FIRST_PRODUCT_KEY if max_key is None else max_key + 1
        )
        self.table.write(
            load_number,
            keyed_versions.withColumn("load_number", lit(load_number)),
            origin,
        )


def dim_product_stable_keys(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Load the product dimension as of `cutoff`, then append later versions without changing keys.

    Rerunning with changed source products or a different cutoff raises LoadConflict; use
    `StableProductDimension` on the same table for subsequent loads.
    """
    src = load_sources(spark, source)
    versions = build_product_versions(src)
    origin = f"{src.version(*PRODUCT_TABLES)} {cutoff}"
    path = f"{output or new_scratch_folder(spark)}/dim_product_stable_keys"
    dimension = StableProductDimension(spark, path)
    start = col("version_start")
    dimension.apply(
        1,
        versions.where(start.isNull() | (start < timestamp_ntz_literal(cutoff))),
        origin,
    )
    dimension.apply(2, versions, origin)
    return dimension.table.read()
