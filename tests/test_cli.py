import json
from datetime import date
from pathlib import Path

import pytest

from tests.builders import make_orders, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.warehouse import dashboard, load


@pytest.fixture
def run(spark, store, data_root, capsys):
    """Return a CLI runner that expands {landing} and {store} to the corresponding options."""

    def run_command(command, *extra_args):
        landing_option = f"--landing {data_root / 'sf0.001'}"
        exit_code = main(
            [
                *command.format(
                    landing=landing_option, store=f"--store {store.root}"
                ).split(),
                *extra_args,
            ]
        )
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_warehouse_workflow_end_to_end(run, store):
    assert run("ensure {landing} {store}") == (0, "built\n")
    assert run("ensure {landing} {store}") == (0, "skipped\n")
    assert "inserted" in run("update {landing} {store}")[1]

    query = "SELECT month_name FROM vw_monthly_revenue WHERE month = :month"
    assert "May 2025" in run("sql {store} --param month=2025-05", query)[1]

    run("dashboard {store} --from 2025-03-01 --to 2025-03-31 --status Returned")
    kpis = store.read("kpis").first()
    returned_count = store.read("recent").count()
    assert kpis.return_rate == pytest.approx(
        100 * returned_count / kpis.total_orders, abs=0.005
    )

    _, export_dir = run("export {store} --from 2025-03-01")
    assert "orders_2025-03-01_end" in export_dir and any(
        Path(export_dir.strip()).glob("*.csv")
    )


def test_landed_order_lines_are_loaded_verified_and_restated(run):
    load_result = run("load {landing} {store}")
    assert load_result[0] == 0 and load_result == run("verify {store}")
    assert "net_revenue_after" in run("restate {landing} {store}")[1]


def test_report_writes_parquet_output(run, spark, tmp_path):
    assert run("report top_cities {landing} --output", str(tmp_path / "cities"))[0] == 0
    assert spark.read.parquet(str(tmp_path / "cities")).count() == 15


def test_warehouse_reports_apply_cli_options(run, spark, store, tmp_path):
    orders = [
        {
            "order_date": date(2024, n, 1),
            "amount": 100 * n,
            "city": f"City {n}",
            "delivery_days": n,
        }
        for n in range(1, 5)
    ]
    load.load_history(
        store,
        make_orders(
            spark,
            [{**order, "ab_group": "AB"[n % 2]} for n, order in enumerate(orders)],
        ),
    )

    def run_report(report_args, *columns):
        output_dir = str(tmp_path / report_args.split()[0])
        assert run(f"report {report_args} {{store}} --output", output_dir)[0] == 0
        return collect_sorted_rows(spark.read.parquet(output_dir), *columns)

    assert run_report("kpis --from 2024-02-01 --to 2024-03-01", "total_revenue") == [
        (500,)
    ]
    assert run_report("growth", "total_orders", "orders_growth") == [(4, 0.0)]
    assert run_report("top_cities --top 2", "city") == [("City 3",), ("City 4",)]
    assert run_report("forecast --periods 5", "month", "forecast")[-1] == (
        "2024-09",
        900,
    )
    assert run_report("ab_test --metric delivery_days", "mean_a", "mean_b") == [
        (2.0, 3.0)
    ]
    for invalid_args in (
        "ab_test {store} --metric quantity",
        "kpis {store} --top 3",
        "top_cities {landing} --top 3",
    ):
        assert run(f"report {invalid_args}")[0] == 1


def test_build_falls_back_to_snapshot_when_catalogue_responses_are_missing(
    run, store, tmp_path
):
    # Synthetic responses, one of which is deliberately truncated.
    bodies = {
        "catalogue/1.json": json.dumps(
            {"products": [{"id": 1, "title": "Lamp", "price": 2}]}, indent=2
        ),
        "catalogue/2.json": '{"products": [{"id": 2, "title": "Cut',
        "carts/1.json": json.dumps(
            {"carts": [{"id": 5, "products": [{"productId": 1}]}]}
        ),
    }
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    for catalogue_dir, expected_source in (
        ("catalogue", "fresh"),
        ("never-landed", "snapshot"),
    ):
        response_args = (
            "--catalogue-responses",
            str(tmp_path / catalogue_dir),
            "--cart-responses",
            str(tmp_path / "carts"),
        )
        assert run("build {landing} {store}", *response_args)[0] == 0
        assert store.manifest.read()["catalogue"] == expected_source
        assert collect_sorted_rows(
            store.read("dim_products"), "product_id", "price_inr"
        ) == [(1, 167.0)]
    assert collect_sorted_rows(store.read("staged_carts").drop("cart_date")) == [
        (5, 0, 1, 1)
    ]
    assert set(collect_sorted_rows(store.read("fact_orders"), "product_name")) == {
        ("Lamp",)
    }


def test_cleans_orders_and_counts_statuses_as_of_timestamp(run):
    assert "duplicate_of" in run("clean {landing} {store}")[1]
    assert "Delivered" in run("statuses {landing} {store}")[1]
    assert (
        "Delivered" not in run("statuses {landing} {store} --as-of 2020-01-01T12:00")[1]
    )


def test_failed_dataset_returns_nonzero_exit_code(run, spark, store, monkeypatch):
    load.load_history(store, make_orders(spark, [{}]))
    failing_dataset = dashboard.Dataset(
        lambda orders_df: orders_df.select("no_such_column")
    )
    monkeypatch.setattr(
        dashboard, "datasets", lambda selection: {"broken": failing_dataset}
    )
    exit_code, output = run("dashboard {store}")
    assert exit_code == 1 and "Some datasets failed" in output
    assert run("tables {store}")[1].split()[::2] == ["dim_customers", "fact_orders"]


def test_load_before_extract_fails_with_actionable_error(run):
    exit_code, output = run("load {store}")
    assert exit_code == 1 and "run the extract first" in output
