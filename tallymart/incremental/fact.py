"""Incremental sales fact loads that handle late, out-of-order and duplicate lines and headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    inline,
    inline_outer,
    isnull,
    lit,
    size,
)

from tallymart.functions.dates import timestamp_ntz_literal
from tallymart.model.costing import with_current_cost
from tallymart.model.facts import FACT_SCHEMA, build_fact_rows, resolve_header_keys
from tallymart.operators.frames import estimate_num_partitions
from tallymart.operators.joins import skew_join, with_lookup_arrays
from tallymart.operators.ranking import top_per_group
from tallymart.sources import ORDER_TABLES, TABLES, Source, Sources, load_sources
from tallymart.storage.loads import AppendTable, PartitionOverwriteTable
from tallymart.storage.ranges import KeyRanges, range_partition_keys
from tallymart.storage.tables import cached, new_scratch_folder

HEADERS, LINES = ORDER_TABLES
ORDER = "sales_order_id"
LINE = "sales_order_detail_id"
LINE_KEY = "sales_order_line_key"
# Memory footprint of an order line with its lookups, as a multiple of a narrow row.
LINE_WIDTH = 3


class FactLoader:
    """Appends each order line to the fact table at `path` once it and its header have arrived.

    Two state tables in `<path>/_state` persist between loads: all headers received so far, and
    pending lines with no header yet. All three tables are range-partitioned by id, and a load reads
    only the ranges its rows fall in. Products, customers and territories come from `src`. Lines are
    deduplicated unless `keep_repeats` is set.
    """

    def __init__(self, src: Sources, path: str, keep_repeats: bool = False):
        self._src, self._keep_repeats = src, keep_repeats
        spark = src.spark
        schema = f"{FACT_SCHEMA}, load_number bigint"
        state_path = f"{path}/_state"
        self.fact = AppendTable(spark, path, schema, range_key=LINE_KEY)
        self.headers = AppendTable(
            spark, f"{state_path}/headers", TABLES[HEADERS], range_key=ORDER
        )
        self.waiting = PartitionOverwriteTable(
            spark, f"{state_path}/waiting", TABLES[LINES], range_key=ORDER
        )

    def apply(
        self, load_number: int, headers: DataFrame, lines: DataFrame, origin: str = ""
    ) -> None:
        """Merge one batch. The fact table is written last, so its commit completes the load."""
        if self.fact.has(load_number, origin):
            return
        last_started_load = self.headers.latest()
        if last_started_load not in (self.fact.latest(), load_number):
            raise ValueError(
                f"load {last_started_load} was stopped halfway and must be run again first"
            )
        self.headers.write(load_number, headers, origin)
        order_ranges = KeyRanges(
            lines.select(ORDER).union(headers.select(ORDER)), ORDER
        )
        prior_headers = self.headers.read_ranges(order_ranges, before=load_number)
        prior_headers = prior_headers.join(
            lines.select(ORDER).distinct(), ORDER, "left_semi"
        )
        # Deduplicate headers, keeping the latest version of each.
        latest_headers = top_per_group(
            prior_headers.unionByName(headers), [ORDER], [desc("modified_date")], 1
        )

        pending_lines = self.waiting.read_ranges(
            order_ranges, before=load_number
        ).unionByName(lines)
        loaded_ids = None
        if not self._keep_repeats:
            loaded_ids = (
                self.fact.read_ranges(KeyRanges(lines, LINE))
                .select(LINE_KEY)
                .toDF(LINE)
            )

        enriched_lines = self._match(pending_lines, latest_headers, loaded_ids)
        with cached(enriched_lines):
            self.waiting.replace_ranges(
                load_number,
                order_ranges,
                enriched_lines.where(isnull("order_date_key")),
            )
            fact_rows = build_fact_rows(enriched_lines.select("*", inline("costs")))
            fact_rows = fact_rows.withColumn("load_number", lit(load_number))
            self.fact.write(load_number, fact_rows, origin, arranged=True)

    def _match(
        self, lines: DataFrame, headers: DataFrame, loaded_ids: DataFrame | None
    ) -> DataFrame:
        """Enrich lines with header keys (null if unmatched) and a product `costs` array.

        Lines are shuffled once, into the fact table's range partitions, and the headers and costs
        they reference are co-partitioned with them. If `loaded_ids` is given, the same shuffle is
        used to drop already loaded lines and deduplicate the rest.
        """
        src = self._src
        partition_keys = range_partition_keys(LINE)
        weighted_count = LINE_WIDTH * lines.count()
        lines = lines.withColumns(partition_keys)
        orders, products = (
            lines.select(*partition_keys, key).distinct()
            for key in (ORDER, "product_id")
        )
        lookups = {
            "costs": ("product_id", with_current_cost(products, src)),
            "keys": (
                ORDER,
                skew_join(orders, resolve_header_keys(headers, src), ORDER),
            ),
        }
        if loaded_ids is not None:
            lookups["loaded"] = (LINE, loaded_ids.withColumns(partition_keys))
            weighted_count += LINE_WIDTH * loaded_ids.count()
        enriched_lines = with_lookup_arrays(
            lines,
            list(partition_keys),
            estimate_num_partitions(src.spark, weighted_count),
            lookups,
        )
        if loaded_ids is not None:
            new_lines = enriched_lines.where(size("loaded") == 0)
            enriched_lines = top_per_group(
                new_lines, [*partition_keys, LINE], [ORDER], 1
            ).drop("loaded", "rank")
        return enriched_lines.select("*", inline_outer("keys")).drop(
            "keys", *partition_keys
        )


def fact_sales_incremental(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the incremental sales fact table, one batch per `modified_date` year.

    A restart resumes from the first incomplete year. Returns one row per order line, with the year
    of the batch that loaded it. Rerunning after the source orders change raises LoadConflict; use
    `FactLoader` on the same table for subsequent batches.
    """
    src = load_sources(spark, source)
    loader = FactLoader(
        src, f"{output or new_scratch_folder(spark)}/fact_sales_incremental"
    )
    headers = src.sales_order_header
    lines = src.sales_order_detail
    origin = src.version(*ORDER_TABLES)
    modified_dates = headers.select("modified_date").union(
        lines.select("modified_date")
    )
    for year in sorted(
        modified_dates.agg(collect_set(F.year("modified_date"))).first()[0]
    ):
        in_year = col("modified_date").between(
            timestamp_ntz_literal(f"{year:04}-01-01"),
            timestamp_ntz_literal(f"{year:04}-12-31 23:59:59.999999"),
        )
        loader.apply(year, headers.where(in_year), lines.where(in_year), origin)
    return loader.fact.read().select(
        "sales_order_line_key",
        "customer_key",
        "product_key",
        "sales_territory_key",
        "order_date_key",
        "order_quantity",
        "sales_amount",
        "total_product_cost",
        col("load_number").cast("int").alias("loaded_year"),
    )
