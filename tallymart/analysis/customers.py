"""Customer value, retention and household analysis.

Unless a job states otherwise, a customer is any customer_id on an order header, even if it is
missing from the customer table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    struct,
)

from tallymart.functions.dates import days_between, month_index, month_start
from tallymart.functions.money import MONEY_TYPE, round_to_cents, percent
from tallymart.model.costing import get_costed_lines, profit_measures
from tallymart.model.lookups import with_person_flag
from tallymart.model.rollups import get_all_orders
from tallymart.operators.graph import connected_components
from tallymart.operators.joins import skew_join
from tallymart.operators.ranking import with_running_totals
from tallymart.sources import Source, Sources, load_sources
from tallymart.storage.tables import materialize

TOP_SCORE = 5


def customer_activity(src: Sources) -> DataFrame:
    """Return recency_days, order_count and total_sales per customer.

    Recency is measured from the latest order date across all customers.
    """
    as_of_date = src.sales_order_header.agg(F.max("order_date")).scalar()
    return (
        get_all_orders(src)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("order_count"),
            round_to_cents(F.sum("sales")).alias("total_sales"),
        )
        .select(
            "customer_id",
            days_between("last_order_date", as_of_date).alias("recency_days"),
            "order_count",
            "total_sales",
        )
    )


def customer_profit_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by lifetime net profit using point-in-time costs; ties share a rank."""
    customers = materialize(
        get_costed_lines(load_sources(spark, source))
        .groupBy("customer_id")
        .agg(*profit_measures())
        .select("customer_id", "total_sales", "net_profit")
    )
    profit_counts = with_running_totals(
        customers.groupBy("net_profit").count(),
        [desc("net_profit")],
        {"so_far": col("count")},
    )
    return skew_join(customers, profit_counts, "net_profit").select(
        *customers.columns, (col("so_far") - col("count") + 1).alias("profit_rank")
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 + floor(5 * fraction of customers with a strictly worse value), so ties get the
    same score. Exact cumulative counts over the distinct values yield at most five thresholds per
    measure, and customers are scored against those without another shuffle.
    """
    customers = materialize(customer_activity(load_sources(spark, source)))
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("total_sales"),
    }
    measure_array = array(*[value.cast(MONEY_TYPE) for value in measures.values()])
    unpivoted = customers.select(posexplode(measure_array).alias("measure", "merit"))
    cumulative_counts = with_running_totals(
        unpivoted.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        {"so_far": col("count")},
    ).withColumn("customers", customers.agg(count("*")).scalar())
    # The running count includes the preceding measures, each of which counts every customer once.
    lower_count = col("so_far") - col("count") - col("measure") * col("customers")
    score = (
        call_function("div", lower_count * TOP_SCORE, col("customers")).cast("int") + 1
    )
    thresholds = (
        cumulative_counts.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("merit"))
        .agg(collect_list(struct("measure", "merit", "score")))
    )

    def compute_score(measure_index: int, value: Column) -> Column:
        thresholds_met = F.filter(
            "thresholds", lambda t: (t.measure == measure_index) & (t.merit <= value)
        )
        return array_max(thresholds_met.score)

    return customers.withColumn("thresholds", thresholds.scalar()).select(
        *customers.columns,
        *[
            compute_score(index, value).alias(name)
            for index, (name, value) in enumerate(measures.items())
        ],
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    customer_months = (
        get_all_orders(load_sources(spark, source))
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("order_month") - month_index("cohort_month")
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            round_to_cents(F.sum("sales")).alias("total_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
            "total_sales",
        )
    )


def customer_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into households, linked transitively by shared persons and addresses.

    Only accounts with a matching person are included. household_id is the household's smallest
    customer_id. Residents of an address are linked to one representative account instead of
    pairwise, so the edge count is linear rather than quadratic in the number of residents.
    """
    src = load_sources(spark, source)
    accounts = with_person_flag(src.sales_customer, src).where("has_person")
    accounts = materialize(accounts.select("customer_id", "person_id"))
    persons = accounts.groupBy("person_id").agg(F.min("customer_id").alias("node"))
    person_addresses = src.business_entity_address.withColumnRenamed(
        "business_entity_id", "person_id"
    )
    residents = materialize(
        skew_join(person_addresses, persons, "person_id").select("address_id", "node")
    )
    representatives = residents.groupBy("address_id").agg(F.min("node").alias("anchor"))
    components = connected_components(
        skew_join(residents, representatives, "address_id"), "node", "anchor"
    )

    person_households = persons.join(components, "node", "left").select(
        "person_id", coalesce("component", "node").alias("household_id")
    )
    members = materialize(
        skew_join(accounts, person_households, "person_id").drop("person_id")
    )
    household_sizes = members.groupBy("household_id").agg(
        count("*").alias("household_size")
    )
    return skew_join(members, household_sizes, "household_id").select(
        *members.columns, "household_size"
    )
