import pyarrow.parquet as pq
import pytest

from tallymart.cli import LOADS, main
from tallymart.plans.catalog import JOBS, STREAMS
from tests.samples import SHOP_TABLES
from tests.support import make_arrow_table

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_jobs_and_streams(capsys):
    main(["list"])
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {*JOBS, *STREAMS} <= listed_names


def test_publish_writes_only_selected_results(shop, tmp_path, capsys):
    main(["publish", shop, str(tmp_path), "--only", "top_category"])
    assert "542.000000" in capsys.readouterr().out
    assert {path.name for path in tmp_path.iterdir()} == {"_runs", "top_category"}


@pytest.mark.parametrize(
    ("arguments", "rows"),
    [(["best_sales_year", "--set", "n=2"], 2), (["dim_sales_territory"], 4)],
)
def test_run_writes_output_under_job_name(shop, tmp_path, arguments, rows):
    job, *options = arguments
    main(["run", job, shop, "--output", str(tmp_path), *options])
    assert pq.read_table(tmp_path / job).num_rows == rows


@pytest.mark.parametrize("table", LOADS)
def test_load_merges_batch(shop, tmp_path, table):
    main(["load", table, "7", shop, str(tmp_path)])
    assert pq.read_table(tmp_path / table / "load=7").num_rows > 0


def test_stream_processes_landing_directory(shop, tmp_path, capsys):
    lines = make_arrow_table("sales_order_detail", SHOP_TABLES["sales_order_detail"])
    pq.write_to_dataset(lines, tmp_path / "sales_order_detail")
    main(
        [
            "stream",
            "stream_best_month",
            str(tmp_path),
            str(tmp_path / "out"),
            "--source",
            shop,
        ]
    )
    assert "January" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [([], "table sales_order_header is missing"), (["--set", "m=2"], "cannot set m=2")],
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, options, message):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "best_sales_year", str(tmp_path), *options])
    assert message in capsys.readouterr().err
