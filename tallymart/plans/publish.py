"""Build the star schema and all reports in a single resumable run."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallymart.functions.money import EXACT_AMOUNT_TYPE
from tallymart.model import costing, dimensions, facts, rollups
from tallymart.operators.frames import union_all
from tallymart.reports import margins, markets, periods, products
from tallymart.sources import Source, load_sources
from tallymart.storage import files
from tallymart.storage.tables import (
    cached,
    get_output_codec,
    new_scratch_folder,
    write_table,
)

RESULT_BUILDERS = {
    "dim_sales_territory": dimensions.territory_rows,
    "dim_customer": dimensions.customer_rows,
    "dim_product": dimensions.product_rows,
    "dim_reseller": dimensions.reseller_rows,
    "fact_sales": facts.sales_rows,
    "best_month_per_year": periods.best_month_per_year,
    "best_sales_year": periods.best_sales_year,
    "top_countries": markets.top_countries,
    "bottom_regions": markets.bottom_regions,
    "top_resellers": markets.top_resellers,
    "reseller_sales_by_country": markets.reseller_sales_by_country,
    "sales_by_channel": markets.sales_by_channel,
    "payment_method_usage": markets.payment_method_usage,
    "category_margin": margins.category_margin,
    "top_profit_products": margins.top_profit_products,
    "catalog_margin": margins.catalog_margin,
    "restock_subcategory": products.restock_subcategory,
    "top_category": products.top_category,
    "least_sold_products": products.least_sold_products,
    "sales_by_color": products.sales_by_color,
}

CONTROL_COLUMNS = ("total_sales", "sales_amount")


def publish_results(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    names: Sequence[str] = tuple(RESULT_BUILDERS),
    concurrency: int = 8,
) -> DataFrame:
    """Write the five model tables and fifteen reports, or those in `names`, to `output`.

    Schemas are validated before any writes. Each run overwrites the tables of earlier runs. If the
    last run was interrupted and the sources and `names` are unchanged, only its unfinished tables
    are built. Returns each table's row count and sales total, computed from the written data.
    """
    names = list(dict.fromkeys(names))
    if not names or not set(names) <= set(RESULT_BUILDERS):
        raise ValueError(
            f"expected one or more of {', '.join(RESULT_BUILDERS)}, not {names}"
        )
    src = load_sources(spark, source)
    src.check()
    run = PublishingRun(
        spark, output or new_scratch_folder(spark), f"{src.version()} {sorted(names)}"
    )

    @inheritable_thread_target(spark)
    def publish_table(name: str) -> DataFrame:
        table = (
            run.read(name)
            if run.has(name)
            else run.write(name, RESULT_BUILDERS[name](spark, src))
        )
        return _compute_control_totals(name, table)

    # Thirteen reports share these three aggregates. Spark reuses the cache by matching query plans.
    aggregates = (
        rollups.get_orders_with_lines(src),
        rollups.compute_product_totals(src),
        costing.compute_product_profit(src),
    )
    with cached(*aggregates), ThreadPoolExecutor(concurrency) as pool:
        control_totals = list(pool.map(publish_table, names))
    run.finish()
    return union_all(control_totals)


class PublishingRun:
    """Track a run's progress with marker files in the output folder.

    `_runs/<n>.started` stores the fingerprint of run n's inputs and `_runs/<n>.finished` marks the
    run complete. A `_RUN_<n>` marker is created in each table's folder after its write commits.
    """

    def __init__(self, spark: SparkSession, output: str, fingerprint: str):
        self._spark, self._output = spark, output
        self._number = max(
            files.numbers_in(spark, f"{output}/_runs", ".started"), default=0
        )
        fingerprint_matches = (
            files.read_text(spark, self._run_marker("started")) == fingerprint
        )
        if not fingerprint_matches or files.exists(spark, self._run_marker("finished")):
            self._number += 1
            files.create_text(spark, self._run_marker("started"), fingerprint)

    def has(self, name: str) -> bool:
        """Return whether this run has already committed the table."""
        return files.exists(self._spark, self._table_marker(name))

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return self._spark.read.parquet(f"{self._output}/{name}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, create its marker for this run and return the written data."""
        table = write_table(
            df, self._output, name, compression=get_output_codec(self._spark)
        )
        files.create_text(self._spark, self._table_marker(name), "")
        return table

    def finish(self) -> None:
        """Mark the run complete so that the next run rebuilds every table."""
        files.create_text(self._spark, self._run_marker("finished"), "")

    def _run_marker(self, state: str) -> str:
        return f"{self._output}/_runs/{self._number}.{state}"

    def _table_marker(self, name: str) -> str:
        return f"{self._output}/{name}/_RUN_{self._number}"


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    amount_cols = [column for column in df.columns if column in CONTROL_COLUMNS]
    total = F.sum(amount_cols[0]) if amount_cols else lit(None)
    return df.agg(
        lit(name).alias("result_name"),
        count("*").alias("row_count"),
        total.cast(EXACT_AMOUNT_TYPE).alias("control_total"),
    )
