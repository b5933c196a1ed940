"""The command line: `python -m gondola <command>`, or spark-submit with `gondola/__main__.py`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gondola.alerts import jobs as alert_jobs
from gondola.alerts.digest import write_digest
from gondola.alerts.log import count_alerts, raise_alerts
from gondola.exploration import jobs as exploration_jobs
from gondola.exploration.checks import CHECKS, run_checks
from gondola.exploration.report import write_report
from gondola.incremental import jobs as incremental_jobs
from gondola.insights import jobs as insight_jobs
from gondola.ml import backtest, demand, stockout
from gondola.ml import jobs as ml_jobs
from gondola.ml.datasets import FORECAST_DATASET, STOCKOUT_DATASET, TEST_PERIOD_START
from gondola.ml.models import ModelStore
from gondola.ml.outlook import DAYS_AHEAD
from gondola.plans import jobs as plan_jobs
from gondola.plans.models import MODELS
from gondola.plans.nightly import NightlyRun
from gondola.plans.warehouse import Warehouse
from gondola.session import build_session
from gondola.sources import jobs as source_jobs
from gondola.sources.extracts import load_extracts
from gondola.sources.schemas import EXTRACT_SCHEMAS
from gondola.sources.tables import Table, store
from gondola.streaming import inventory, sales
from gondola.warehouse import jobs as warehouse_jobs
from gondola.warehouse.quality import run_tests

Options = argparse.Namespace
MAX_DISPLAY_ROWS = 120

JOB_MODULES = (
    plan_jobs,
    source_jobs,
    warehouse_jobs,
    exploration_jobs,
    insight_jobs,
    alert_jobs,
    incremental_jobs,
    ml_jobs,
)
JOBS = {
    name: job
    for module in JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "sales-files": sales.SalesFileStream,
    "fact-sales": sales.FactSalesStream,
    "sales-daily": sales.SalesDailyStream,
    "sales-anomalies": sales.SalesAnomalyStream,
    "stockout-risk": inventory.StockoutRiskStream,
    "risk-scores": inventory.RiskScoreStream,
    "inventory-anomalies": inventory.InventoryAnomalyStream,
}


def load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the CSV extracts into the warehouse's raw tables."""
    folders = (options.extracts, options.warehouse)
    delimiters = dict(options.delimiter)
    return load_extracts(
        spark, *folders, options.select or EXTRACT_SCHEMAS, delimiters, options.drifted
    )


def build(spark: SparkSession, options: Options) -> DataFrame:
    """Build all models, or the selected ones with what they depend on."""
    warehouse = _get_warehouse(spark, options)
    return warehouse.row_counts(
        warehouse.build(options.select or MODELS, options.run_id)
    )


def test(spark: SparkSession, options: Options) -> None:
    """Run the data tests. The exit status is 1 if any of them fails."""
    report = run_tests(_get_warehouse(spark, options), options.out)
    _show(report.results)
    if not report.all_passed:
        raise SystemExit(1)


def alerts(spark: SparkSession, options: Options) -> DataFrame:
    """Write the day's alert log from the built warehouse."""
    logged = raise_alerts(
        spark, _get_warehouse(spark, options), options.logs, options.stamp
    )
    return count_alerts(logged)


def digest(spark: SparkSession, options: Options) -> None:
    """Write and print the digest of the newest alert log."""
    print(write_digest(spark, options.logs, options.out).text())


def nightly(spark: SparkSession, options: Options) -> DataFrame:
    """Load, build, test, alert and digest. Repeat the stamp to resume a stopped run."""
    return NightlyRun(
        spark, options.extracts, options.warehouse, options.out, options.stamp
    ).run()


def explore(spark: SparkSession, options: Options) -> DataFrame:
    """Store the exploratory profile of the built warehouse."""
    return write_report(spark, _get_warehouse(spark, options), options.out)


def check(spark: SparkSession, options: Options) -> DataFrame:
    """Store the signal, shortfall, margin and seasonal checks of the built warehouse."""
    return run_checks(
        Warehouse(spark, options.warehouse), options.out, options.select or CHECKS
    )


def train(spark: SparkSession, options: Options) -> DataFrame:
    """Store a training set from the built warehouse, then fit and save models."""
    warehouse = _get_warehouse(spark, options)
    if options.kind == "demand":
        return demand.compare_forecasts(
            FORECAST_DATASET.store(warehouse, options.out), options.out
        )
    training_set = STOCKOUT_DATASET.store(warehouse, options.out)
    if options.kind == "risk":
        models = ModelStore(spark, f"{options.out}/models")
        forest = stockout.train_risk_model(training_set, models, options.test_start)
        return forest.importances(spark)
    names = (
        stockout.BASELINE_MODELS
        if options.kind == "baselines"
        else stockout.BOOSTED_MODELS
    )
    return stockout.train_classifiers(training_set, names, options.out)


def reorder_value(spark: SparkSession, options: Options) -> DataFrame:
    """Backtest the saved risk model: the lost revenue that it flagged in time for a reorder."""
    warehouse = _get_warehouse(spark, options)
    start = options.test_start
    models = ModelStore(spark, options.models)
    scores = stockout.store_test_scores(
        STOCKOUT_DATASET.rows(warehouse), models, options.out, start
    )
    events = backtest.score_events(warehouse, scores, start)
    return backtest.estimate_recapture_scenarios(backtest.flag_catchable(events))


def compare_models(spark: SparkSession, options: Options) -> DataFrame:
    """Backtest saved stock-out classifiers month by month, without fitting any."""
    saved = Warehouse(spark, options.warehouse), ModelStore(spark, options.models)
    return backtest.run_monthly_backtest(
        *saved, options.names, options.test_start, options.threshold
    )


def forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Store the saved demand model's forecasts for the coming days."""
    period = {"start": options.start, "days": options.days}
    return ml_jobs.demand_forecast_ahead(
        spark, options.warehouse, options.out, models_dir=options.models, **period
    )


def stream(spark: SparkSession, options: Options) -> DataFrame:
    """Start or resume a streaming job on the Parquet files in a landing folder."""
    job_class, inputs = STREAMS[options.kind], {}
    needs = inspect.signature(job_class).parameters
    if "tables" in needs:
        inputs["tables"] = Warehouse(spark, _get_required_option(options, "warehouse"))
    if "models" in needs:
        inputs["models"] = ModelStore(spark, _get_required_option(options, "models"))
    job = job_class(spark, options.out, **inputs)
    job.start(options.landing, options.every, options.max_files).awaitTermination()
    return job.result()


def run(spark: SparkSession, options: Options) -> DataFrame:
    """Run any single job. It reads the models that are built and computes those that aren't."""
    job = JOBS[options.job]
    takes = inspect.signature(job).parameters
    if options.models and "models_dir" not in takes:
        raise SystemExit(f"{options.job} uses no saved model")
    offered = {
        "out_dir": options.out,
        "stamp": options.stamp,
        "models_dir": options.models,
    }
    result = job(
        spark, options.data, **{name: offered[name] for name in offered.keys() & takes}
    )
    if options.out and "out_dir" not in takes:
        return store(result, f"{options.out}/{options.job}")
    return result


def unused(spark: SparkSession, options: Options) -> None:
    """List the folders that the current version of a stored table no longer needs."""
    for folder in Table(spark, options.table).unused_folders():
        print(folder)


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.data)


def _get_required_option(options: Options, name: str) -> str:
    if not getattr(options, name):
        raise SystemExit(f"{options.kind} needs --{name}")
    return getattr(options, name)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gondola", description="Shelf and inventory analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "extracts": {"required": True, "help": "folder of the CSV extracts"},
        "warehouse": {"required": True, "help": "folder of the warehouse"},
        "data": {
            "help": "folder of the source tables, if they are not in the warehouse"
        },
        "logs": {"required": True, "help": "folder of the alert logs"},
        "models": {"required": True, "help": "folder of the saved models"},
        "out": {"required": True, "help": "folder for what the command stores"},
        "stamp": {
            "type": datetime.fromisoformat,
            "default": datetime.now().replace(microsecond=0),
            "help": "label of the run, such as '2026-01-01 06:00:00'; by default the current time",
        },
        "test-start": {
            "type": date.fromisoformat,
            "default": TEST_PERIOD_START,
            "help": "first day that the risk model doesn't learn from (default: %(default)s)",
        },
    }

    def command(action: Callable, *option_names: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for option in option_names:
            added.add_argument(f"--{option}", **shared[option])
        return added

    command(nightly, "extracts", "warehouse", "out", "stamp")
    loading = command(load, "extracts", "warehouse")
    loading.add_argument(
        "--select", nargs="+", choices=EXTRACT_SCHEMAS, metavar="TABLE"
    )
    loading.add_argument(
        "--delimiter",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "CHARACTER"),
    )
    loading.add_argument(
        "--drifted",
        action="store_true",
        help="keep extra columns and accept absent ones",
    )
    building = command(build, "warehouse", "data")
    building.add_argument("--select", nargs="+", choices=MODELS, metavar="MODEL")
    building.add_argument(
        "--run-id", help="repeat the id of a stopped build to resume it"
    )
    command(test, "warehouse", "data", "out")
    command(alerts, "warehouse", "data", "logs", "stamp")
    command(digest, "logs", "out")
    command(explore, "warehouse", "data", "out")
    checking = command(check, "warehouse", "out")
    checking.add_argument("--select", nargs="+", choices=CHECKS, metavar="CHECK")
    training = command(train, "warehouse", "data", "out", "test-start")
    training.add_argument("kind", choices=("baselines", "boosted", "risk", "demand"))
    command(reorder_value, "warehouse", "data", "models", "out", "test-start")
    comparing = command(compare_models, "warehouse", "models", "test-start")
    comparing.add_argument("names", nargs="+", metavar="MODEL")
    comparing.add_argument(
        "--threshold", type=float, default=backtest.WARNING_THRESHOLD
    )
    forecasting = command(forecast, "warehouse", "models", "out")
    forecasting.add_argument("--start", type=date.fromisoformat, default=date.today())
    forecasting.add_argument("--days", type=int, default=DAYS_AHEAD)
    streaming = command(stream, "out")
    streaming.add_argument("kind", choices=STREAMS)
    streaming.add_argument(
        "--landing", required=True, help="folder in which source files land"
    )
    streaming.add_argument(
        "--warehouse", help="for the jobs that look up products or suppliers"
    )
    streaming.add_argument(
        "--models", help="folder of the saved models, for risk-scores"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    streaming.add_argument("--max-files", type=int, help="most files in one batch")
    running = command(run, "stamp")
    running.add_argument("job", choices=JOBS, metavar="JOB", help="one of: %(choices)s")
    running.add_argument(
        "--data", required=True, help="a warehouse, or a folder of source tables"
    )
    running.add_argument(
        "--models", help="folder of saved models to use instead of fitting one"
    )
    running.add_argument("--out", help="folder in which to store the result")
    command(unused).add_argument("table", help="folder of a stored table")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gondola").setLevel(logging.INFO)
    result = options.action(build_session(), options)
    if result is not None:
        _show(result)
