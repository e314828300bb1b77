"""Command-line interface to publish results, run a job, load a batch or start a stream."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallymart.incremental.fact import FactLoader
from tallymart.incremental.monthly import MonthlySales
from tallymart.incremental.product_keys import PRODUCT_TABLES, StableProductDimension
from tallymart.incremental.shipments import ShipmentFact
from tallymart.model.dimensions import build_product_versions
from tallymart.operators.joins import skew_join
from tallymart.plans.catalog import GROUPS, JOBS, STREAMS
from tallymart.plans.publish import RESULT_BUILDERS, publish_results
from tallymart.session import build_session
from tallymart.sources import ORDER_TABLES, SchemaError, Sources, load_sources
from tallymart.storage.loads import LoadConflict
from tallymart.storage.tables import scratch_scope, write_table
from tallymart.streaming.feed import read_stream

# Maps each streaming job input parameter to its source table.
STREAM_INPUTS = {"headers": "sales_order_header", "lines": "sales_order_detail"}
LOADS = (
    "fact_sales_incremental",
    "fact_shipment",
    "monthly_sales",
    "dim_product_stable_keys",
)


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a short message on usage, schema or load conflict errors."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        with scratch_scope():
            args.command(args)
    except (UsageError, SchemaError, LoadConflict) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    source_kwargs = {"help": "folder with the source tables"}
    output_kwargs = {"help": "folder to write tables into"}
    set_kwargs = {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "job parameter",
    }

    add_command("list", _list)

    publish = add_command("publish", _publish)
    publish.add_argument("source", **source_kwargs)
    publish.add_argument("output", **output_kwargs)
    publish.add_argument(
        "--only",
        nargs="+",
        choices=RESULT_BUILDERS,
        default=RESULT_BUILDERS,
        metavar="RESULT",
    )

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a batch job from the list"
    )
    run.add_argument("source", **source_kwargs)
    run.add_argument("--output", **output_kwargs)
    run.add_argument("--set", **set_kwargs)

    load = add_command("load", _load)
    load.add_argument("table", choices=LOADS)
    load.add_argument(
        "number", type=int, help="the load's number, higher than any before it"
    )
    load.add_argument(
        "source", help="folder with the batch's orders and the other tables"
    )
    load.add_argument("output", **output_kwargs)

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=STREAMS, metavar="job", help="a stream from the list"
    )
    stream.add_argument(
        "landing", help="folder with a subfolder of arriving files per table"
    )
    stream.add_argument("output", **output_kwargs)
    stream.add_argument(
        "--source", help="folder with the static tables (default: landing)"
    )
    stream.add_argument("--max-files", type=int, default=1000, help="files per batch")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--set", **set_kwargs)
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the available jobs with their descriptions and parameters."""
    for group, jobs in {**GROUPS, "streams": STREAMS.values()}.items():
        print(f"{group}:")
        for job in jobs:
            options = "".join(
                f" [{name}={value}]" for name, value in _get_job_defaults(job).items()
            )
            print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}{options}")


def _publish(args: argparse.Namespace) -> None:
    """Write the star schema and the fifteen reports."""
    _show_preview(
        publish_results(build_session(), args.source, args.output, list(args.only))
    )


def _run(args: argparse.Namespace) -> None:
    """Run a batch job and preview its first rows. With --output, also write the full result."""
    job = JOBS[args.job]
    options = _parse_job_options(job, args.set)
    if "output" in inspect.signature(job).parameters:
        _show_preview(job(build_session(), args.source, args.output, **options))
    else:
        result = job(build_session(), args.source, **options)
        _show_preview(
            write_table(result, args.output, args.job) if args.output else result
        )


def _load(args: argparse.Namespace) -> None:
    """Merge one batch into the target table."""
    spark = build_session()
    path = f"{args.output}/{args.table}"
    src = load_sources(spark, args.source)
    match args.table:
        case "fact_sales_incremental":
            FactLoader(src, path).apply(args.number, *_get_order_inputs(src))
        case "fact_shipment":
            ShipmentFact(spark, path).apply(args.number, *_get_order_inputs(src))
            _report_orphan_lines(src)
        case "monthly_sales":
            MonthlySales(spark, path).apply(args.number, *_get_order_inputs(src))
            _report_orphan_lines(src)
        case "dim_product_stable_keys":
            product_versions = build_product_versions(src)
            source_version = src.version(*PRODUCT_TABLES)
            StableProductDimension(spark, path).apply(
                args.number, product_versions, source_version
            )


def _get_order_inputs(src: Sources) -> tuple[DataFrame, DataFrame, str]:
    return src.sales_order_header, src.sales_order_detail, src.version(*ORDER_TABLES)


def _report_orphan_lines(src: Sources) -> None:
    orphan_lines = skew_join(
        src.sales_order_detail, src.sales_order_header, "sales_order_id", "left_anti"
    )
    print(
        f"{orphan_lines.count()} lines were left out because the batch has no header for them"
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from files arriving in a landing folder."""
    job = STREAMS[args.job]
    options = _parse_job_options(job, args.set)
    spark = build_session()
    parameters = inspect.signature(job).parameters
    for name, table in STREAM_INPUTS.items():
        if name in parameters:
            options[name] = read_stream(
                spark, f"{args.landing}/{table}", table, args.max_files
            )
    if "source" in parameters:
        options["source"] = args.source or args.landing
    _show_preview(
        job(path=f"{args.output}/{args.job}", every=args.every, **options).result()
    )


def _get_job_defaults(job: Callable) -> dict[str, int | float | str]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if isinstance(p.default, int | float | str)
    }


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE strings into keyword arguments, casting each to the type of its default."""
    defaults, options = _get_job_defaults(job), {}
    for assignment in assignments:
        try:
            name, value = assignment.split("=", 1)
            options[name] = type(defaults[name])(value)
        except (KeyError, ValueError):
            raise UsageError(
                f"cannot set {assignment}; {job.__name__} takes {defaults}"
            ) from None
    return options


def _show_preview(df: DataFrame) -> None:
    df.show(25, truncate=40)
