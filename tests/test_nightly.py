"""Tests for the nightly job and the CLI commands that use the warehouse it builds."""

import json
from datetime import datetime, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from gondola.alerts.log import AlertLog
from gondola.cli import JOBS, main
from gondola.definitions import load_sql_definitions
from gondola.exploration.checks import CHECKS, run_checks
from gondola.plans import nightly
from gondola.plans.warehouse import Warehouse
from gondola.sources.extracts import extract_path, write_csv
from gondola.sources.raw import read_source
from gondola.sources.schemas import EXTRACT_SCHEMAS
from gondola.sources.tables import Table
from tests.support import arrow_source, assert_same_rows, run_sql

RUN_TIMESTAMP = datetime(2026, 1, 1, 6, 0, 0)
STATEMENTS = load_sql_definitions()


@pytest.fixture(scope="module")
def night(spark, odd_dir, tmp_path_factory):
    """Return the directory of a nightly run that failed and resumed at each stage after load."""
    root = tmp_path_factory.mktemp("night")
    for table in EXTRACT_SCHEMAS:
        write_csv(
            read_source(spark, odd_dir, table), extract_path(f"{root}/extracts", table)
        )
    dirs = [f"{root}/{name}" for name in ("extracts", "warehouse", "reports")]
    for step in ("Warehouse.build", "run_tests", "raise_alerts", "write_digest"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="stop"
        ):
            patch.setattr(
                f"{nightly.__name__}.{step}", Mock(side_effect=OSError("stop"))
            )
            nightly.NightlyRun(spark, *dirs, RUN_TIMESTAMP).run()
    options = zip(("--extracts", "--warehouse", "--out"), dirs, strict=True)
    main(["nightly", *map("=".join, options), f"--stamp={RUN_TIMESTAMP}"])
    return root


def test_resumed_run_produces_same_alerts_as_uninterrupted_run(spark, odd_dir, night):
    logged_df = AlertLog(spark, f"{night}/reports/alert_logs").read(RUN_TIMESTAMP)
    assert_same_rows(logged_df, run_sql(odd_dir, STATEMENTS["daily_alerts"]))
    (digest_path,) = (night / "reports/digests").glob("digest_*.txt")
    assert f"{logged_df.count()} total" in digest_path.read_text(encoding="utf-8")


def test_finished_stages_are_recorded_and_not_rerun(spark, night):
    tables = (Table(spark, str(path)) for path in (night / "warehouse").iterdir())
    versions = {table.version().number for table in tables}
    assert versions == {1}
    status_files = (night / "reports/runs/20260101_060000").glob("*.json")
    outcomes = {path.stem: json.loads(path.read_text()) for path in status_files}
    finished = {
        stage for stage, outcome in outcomes.items() if outcome["status"] == "finished"
    }
    assert finished == {"load", "build", "test", "alert", "digest"}
    assert len(outcomes) - len(finished) == 4
    assert outcomes["test"]["all_passed"] is False


def test_failed_data_tests_set_nonzero_exit_code(night, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        main(["test", f"--warehouse={night}/warehouse", f"--out={tmp_path}"])


def test_single_job_runs_on_loaded_tables(spark, odd_dir, night, tmp_path, capsys):
    main(
        ["run", "revenue_by_weekday", f"--data={night}/warehouse", f"--out={tmp_path}"]
    )
    assert "Monday" in capsys.readouterr().out
    output_df = Table(spark, f"{tmp_path}/revenue_by_weekday").read()
    assert_same_rows(output_df, JOBS["revenue_by_weekday"](spark, odd_dir))


def test_single_job_scans_materialized_models(spark, night):
    input_files = JOBS["revenue_by_weekday"](spark, f"{night}/warehouse").inputFiles()
    assert input_files and all("/warehouse/fact_sales/" in path for path in input_files)


def test_anomaly_alerts_read_only_last_two_monthly_partitions(
    spark, odd_dir, night, monkeypatch
):
    input_files, original_read = [], Table.read

    def read_spy(*args):
        input_files.extend(original_read(*args).inputFiles())
        return original_read(*args)

    monkeypatch.setattr(Table, "read", read_spy)
    for name in ("alerts_sales_anomaly", "alerts_inventory_anomaly"):
        alerts_df = JOBS[name](spark, f"{night}/warehouse")
        assert_same_rows(alerts_df, run_sql(odd_dir, STATEMENTS[name]))
    assert len({path.rpartition("/")[0] for path in input_files}) == 4
    assert len(list(night.glob("warehouse/anomaly_*/data-*/part=*"))) > 6


def test_later_run_writes_separate_alert_log(spark, night, empty_dir, tmp_path):
    command = ["run", "daily_alerts", f"--out={tmp_path}"]
    main([*command, f"--data={empty_dir}", "--stamp=2020-01-01"])
    main([*command, f"--data={night}/warehouse"])
    log = AlertLog(spark, f"{tmp_path}/alert_logs")
    assert datetime.now() - log.newest_run() < timedelta(hours=1)
    assert log.read(log.newest_run()).count() > 0


def test_checks_run_against_materialized_tables(spark, odd_dir, night, tmp_path):
    summary = run_checks(
        Warehouse(spark, f"{night}/warehouse"), str(tmp_path)
    ).collect()
    expected = {name: run_sql(odd_dir, STATEMENTS[name]) for name in CHECKS}
    for name, rows in expected.items():
        assert_same_rows(Table(spark, f"{tmp_path}/{name}").read(), rows)
    assert len(summary) == 29
    for check_name, column, *stats in summary:
        values = expected[check_name][column].drop_null().to_pylist()
        min_max = min(values, default=None), max(values, default=None)
        assert stats == pytest.approx(
            [len(expected[check_name]), len(values), *min_max]
        )
    with pytest.raises(FileNotFoundError, match="fact_sales"):
        unbuilt_warehouse_args = [f"--warehouse={odd_dir}", f"--out={tmp_path}"]
        main(["check", *unbuilt_warehouse_args, "--select=negative_margin_worst"])


def test_stream_looks_up_products_in_warehouse(
    spark, odd_dir, odd_rows, night, tmp_path
):
    source = "raw_sales_transactions"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        arrow_source(source, odd_rows[source]), landing_dir / "lines.parquet"
    )
    command = ["stream", "fact-sales", f"--landing={landing_dir}", f"--out={tmp_path}"]
    with pytest.raises(SystemExit, match="needs --warehouse"):
        main(command)
    main([*command, f"--warehouse={night}/warehouse"])
    expected = run_sql(
        odd_dir,
        f"""SELECT DISTINCT fact.*, load_date
            FROM ({STATEMENTS["fact_sales"]}) fact JOIN {source} USING (transaction_id)""",
    )
    assert_same_rows(Table(spark, f"{tmp_path}/fact_sales").read(), expected)
