"""Registry of jobs by name.

A batch job is a public function whose first parameters are `spark` and `source`. Jobs added to a
package listed here are automatically exposed on the command line and covered by the shared tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame

from tallymart.model import dimensions, facts, history
from tallymart.plans.publish import publish_results
from tallymart.sources.scan import source_scan
from tallymart.streaming import entities, landing, totals

Job = Callable[..., DataFrame]

MODEL_JOBS = (
    publish_results,
    source_scan,
    dimensions.dim_sales_territory,
    dimensions.dim_customer,
    dimensions.dim_product,
    dimensions.dim_reseller,
    dimensions.dim_date,
    history.customer_dimension_history,
    facts.fact_sales,
    facts.fact_sales_conformed,
)
JOB_PACKAGES = (
    "reports",
    "quality",
    "analysis",
    "incremental",
    "sketches",
    "learning",
    "extracts",
)


def _discover_jobs(package: str) -> Iterator[Job]:
    for module_info in pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    ):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and name[0] != "_"
            ):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    yield member


GROUPS: dict[str, tuple[Job, ...]] = {
    "model": MODEL_JOBS,
    **{
        package: tuple(_discover_jobs(f"tallymart.{package}"))
        for package in JOB_PACKAGES
    },
}
JOBS: dict[str, Job] = {job.__name__: job for jobs in GROUPS.values() for job in jobs}

STREAMS = {
    stream.__name__: stream
    for stream in (
        landing.stream_line_dedup,
        landing.stream_fact_sales,
        totals.stream_best_month,
        totals.stream_restock_demand,
        totals.stream_payment_usage,
        entities.stream_product_profit,
        entities.stream_customer_order_runs,
    )
}


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB reference query for the job's default output, or None if it has none.

    Queries live in the `sql` folder of the job's package. Tests compare the two results.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
