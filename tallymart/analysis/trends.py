"""Sales trends. Windows run over aggregated rows, so their size is bounded by the date range."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    datediff,
    explode,
    grouping,
    grouping_id,
    isnotnull,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sequence,
    to_date,
    unix_date,
    when,
    year,
)

from tallymart.functions.dates import month_index, month_start
from tallymart.functions.money import (
    round_to_cents,
    zero_if_null,
    percent,
    rounded_quotient,
)
from tallymart.model.lookups import with_product_hierarchy
from tallymart.model.rollups import (
    order_year,
    roll_up,
    get_orders_with_lines,
    sum_lines,
)
from tallymart.operators.frames import repartition_for_rows, merge_bucket
from tallymart.sources import Source, load_sources
from tallymart.storage.tables import write_table


def sales_cube(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write sales by year, territory group, category and channel, with all subtotals.

    rolled_up is a bitmask that distinguishes subtotals from null dimension values: 8 for year,
    4 for territory_group, 2 for category and 1 for online_order_flag.

    Order counts are exact without a distinct count. An order has one value in every dimension
    except category, so counts are additive as long as cross-category totals count only each order's
    first row. Lines are aggregated in tasks of bounded size, and an order that spans many input
    files is split into partial aggregates.
    """
    src = load_sources(spark, source)
    lines = src.sales_order_detail.select(
        "sales_order_id",
        "product_id",
        "order_qty",
        "line_total",
        merge_bucket().alias("part"),
    )
    lines = with_product_hierarchy(lines, src, "left")
    lines = repartition_for_rows(
        lines, src.sales_order_detail.count(), "sales_order_id", "part"
    )
    order_window = Window.partitionBy("sales_order_id").orderBy("category")
    row_num = row_number().over(order_window)
    category_start = rank().over(order_window)
    base_totals = (
        sum_lines(lines, "sales_order_id", "part", "category")
        .withColumns(
            {"is_first": row_num == 1, "opens_category": row_num == category_start}
        )
        .join(src.sales_order_header, "sales_order_id")
        .join(src.sales_territory, "territory_id", "left")
        .groupBy(order_year(), "territory_group", "category", "online_order_flag")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            count_if("opens_category").alias("category_orders"),
            count_if("is_first").alias("orders"),
        )
    )
    is_category_rolled_up = grouping("category") == 1
    order_count = when(is_category_rolled_up, F.sum("orders")).otherwise(
        F.sum("category_orders")
    )
    dimensions = ["year", "territory_group", "category", "online_order_flag"]
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        round_to_cents(F.sum("sales")).alias("total_sales"),
        F.sum("units").alias("units_sold"),
        order_count.alias("order_count"),
    )
    result = cube.select(
        "rolled_up", *dimensions, "total_sales", "units_sold", "order_count"
    )
    return write_table(result, output, "sales_cube")


def monthly_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly sales, year-to-date sales and year-over-year growth per territory.

    Months with no order lines between a territory's first and last sales month are zero-filled.
    """
    src = load_sources(spark, source)
    monthly_sales = roll_up(
        get_orders_with_lines(src),
        "territory_id",
        month_start("order_date").alias("sold_month"),
    )
    next_sales_month = lead("sold_month").over(
        Window.partitionBy("territory_id").orderBy("sold_month")
    )
    gap_months = zero_if_null(month_index("next_sold") - month_index("sold_month") - 1)
    filled_months = (
        monthly_sales.join(src.sales_territory.select("territory_id"), "territory_id")
        .withColumn("next_sold", next_sales_month)
        .withColumn("step", explode(sequence(lit(0), gap_months)))
        .select(
            "territory_id",
            add_months("sold_month", "step").alias("order_month"),
            when(col("step") == 0, col("sales")).otherwise(0).alias("sales"),
        )
    )
    territory_window = Window.partitionBy("territory_id").orderBy("order_month")
    ytd_window = Window.partitionBy("territory_id", year("order_month")).orderBy(
        "order_month"
    )
    return filled_months.withColumn(
        "prior", lag("sales", 12).over(territory_window)
    ).select(
        "territory_id",
        "order_month",
        round_to_cents("sales").alias("total_sales"),
        round_to_cents(F.sum("sales").over(ytd_window)).alias("ytd_sales"),
        round_to_cents("prior").alias("prior_year_sales"),
        percent(col("sales") - col("prior"), col("prior")).alias("growth_pct"),
    )


def daily_sales_spikes(
    spark: SparkSession, source: Source, baseline_days: int = 28, factor: int = 3
) -> DataFrame:
    """Find days when a territory's sales exceed `factor` times its trailing daily average.

    The baseline averages the preceding `baseline_days` days, counting days with no order lines as
    zero. It must be positive, and the territory must have at least that many days of history.
    """
    orders = get_orders_with_lines(load_sources(spark, source)).where(
        isnotnull("territory_id")
    )
    territory_window = Window.partitionBy("territory_id").orderBy(
        unix_date("order_day")
    )
    daily_sales = roll_up(
        orders, "territory_id", to_date("order_date").alias("order_day")
    ).withColumns(
        {
            "recent": F.sum("sales").over(
                territory_window.rangeBetween(-baseline_days, -1)
            ),
            "first_day": F.min("order_day").over(territory_window),
        }
    )
    spikes = daily_sales.where(
        (datediff("order_day", "first_day") >= baseline_days)
        & (col("recent") > 0)
        & (col("sales") * baseline_days > col("recent") * factor)
    )
    return spikes.select(
        "territory_id",
        "order_day",
        round_to_cents("sales").alias("total_sales"),
        rounded_quotient(col("recent"), lit(baseline_days)).alias("baseline"),
    )
