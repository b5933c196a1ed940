"""Streams end with the batch jobs' results, whatever the batch boundaries and restarts."""

from itertools import pairwise
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from gondola.alerts import rules
from gondola.ml.stockout import train_risk_model
from gondola.plans.models import ModelTables
from gondola.sources import sales_files
from gondola.sources.tables import Table
from gondola.streaming import inventory, sales
from gondola.warehouse.anomalies import inventory_anomalies
from tests.support import (
    arrow_source,
    assert_same_rows,
    day,
    collect_sorted,
    count_stored_rows,
)


@pytest.fixture
def tables(spark, odd_dir):
    return ModelTables(spark, odd_dir)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Land rows as a file and run a job. With `crash`, its first try dies after one table write."""
    landing = tmp_path / "landing"
    landing.mkdir()
    commit = Table._commit

    def commit_and_stop(*arguments):
        commit(*arguments)
        raise OSError("stop")

    def land_and_run(job, rows, crash=False):
        name = f"{len(list(landing.iterdir()))}.parquet"
        pq.write_table(arrow_source(job.source, rows), landing / name)
        if crash:
            stopping = pytest.raises(StreamingQueryException, match="OSError: stop")
            with monkeypatch.context() as patch, stopping:
                patch.setattr(Table, "_commit", commit_and_stop)
                job.catch_up(str(landing))
        job.catch_up(str(landing))
        return job.result()

    return land_and_run


@pytest.fixture
def stream_all(deliver, odd_rows):
    """Feed a job its whole source in three batches, with a crash in the second."""

    def feed(job, order=None):
        rows = odd_rows[job.source]
        rows = sorted(rows, key=lambda row: row[order]) if order else rows
        cuts = [0, len(rows) // 2, len(rows) * 9 // 10, len(rows)]
        for number, (start, end) in enumerate(pairwise(cuts)):
            result = deliver(job, rows[start:end], crash=number == 1)
        return result

    return feed


def test_copies_in_other_batches_are_stored_once(spark, tables, stream_all, tmp_path):
    fact = stream_all(sales.FactSalesStream(spark, str(tmp_path), tables))
    assert_same_rows(fact, tables["fact_sales"].distinct())


def test_daily_sales_include_late_lines(spark, tables, stream_all, tmp_path):
    daily = stream_all(sales.SalesDailyStream(spark, str(tmp_path)), "load_date")
    assert_same_rows(daily, tables["feat_sales_daily"].select(*daily.columns))


@pytest.mark.parametrize("order", ["load_date", None])
def test_sales_anomalies_equal_those_of_the_whole_table(
    spark, tables, stream_all, tmp_path, order
):
    found = stream_all(sales.SalesAnomalyStream(spark, str(tmp_path)), order)
    assert_same_rows(
        found, tables["anomaly_sales"].filter("is_anomaly").select(*found.columns)
    )


def test_sales_history_is_summed_and_scored_in_one_shuffle(spark, tables, tmp_path):
    job = sales.SalesAnomalyStream(spark, str(tmp_path))
    history = tables[job.source].select(
        *sales.DAILY_KEYS, col("units_sold").alias("daily_units_sold")
    )
    plan = (
        job.detect(job.steps(history))._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange") == 1


def test_batches_may_change_more_series_than_can_be_broadcast(
    spark, tables, stream_all, tmp_path, monkeypatch
):
    for module in ("operators.joins", "streaming.rescoring"):
        monkeypatch.setattr(f"gondola.{module}.BROADCAST_KEY_ROWS", 0)
    found = stream_all(sales.SalesAnomalyStream(spark, str(tmp_path)))
    assert_same_rows(
        found, tables["anomaly_sales"].filter("is_anomaly").select(*found.columns)
    )


def test_a_late_line_withdraws_the_anomaly_of_a_later_day(spark, deliver, tmp_path):
    def line(number, units):
        return {
            "store_id": None,
            "sku_id": 1,
            "sale_date": day(number),
            "units_sold": units,
        }

    job = sales.SalesAnomalyStream(spark, str(tmp_path))
    assert deliver(job, []).count() == 0
    usual = [line(3 * number, 5 + number % 2) for number in range(30)]
    assert collect_sorted(deliver(job, [*usual, line(200, 20)]), "sale_date") == [
        (day(200),)
    ]
    assert collect_sorted(deliver(job, [line(None, -90)]), "sale_date") == [
        (None,),
        (day(200),),
    ]
    assert collect_sorted(deliver(job, [line(3, 50)]), "sale_date") == [(None,)]


def test_history_beyond_the_open_months_is_remembered_and_can_be_revised(
    spark, deliver, tmp_path
):
    def lines(units_by_step):
        return [
            {"sku_id": 1, "sale_date": day(20 * step), "units_sold": units}
            for step, units in units_by_step.items()
        ]

    job = sales.SalesAnomalyStream(spark, str(tmp_path))
    deliver(job, lines({step: 5 + step % 2 for step in range(24)}))
    deliver(job, lines({24: 5}))
    first_lead_in = job.lead_in.read().count()
    found = deliver(
        job, lines({step: 5 + step % 2 for step in range(25, 30)} | {30: 20})
    )
    assert 0 < first_lead_in < job.lead_in.read().count()
    assert collect_sorted(found, "sale_date") == [(day(600),)]
    assert deliver(job, lines({3: 50})).count() == 0
    assert deliver(job, lines({31: 20})).count() == 0


def test_each_file_is_loaded_once_and_its_ledger_row_agrees(
    spark, tables, odd_rows, stream_all, deliver, tmp_path
):
    job = sales.SalesFileStream(spark, str(tmp_path))
    stream_all(job)
    ledger = deliver(job, odd_rows[job.source][5:9]).collect()
    batch = sales_files.load_files(tables[job.source], f"{tmp_path}/batch")
    assert_same_rows(job.lines.read(), batch.accepted)
    assert_same_rows(job.quarantine.read(), batch.rejected)
    accepted = batch.accepted.collect()
    rejected = batch.rejected.collect()
    assert len(ledger) == len(odd_rows[job.source])
    for entry in ledger:
        units = [
            line.units_sold or 0 for line in accepted if line.file_id == entry.file_id
        ]
        assert (entry.accepted_lines, entry.units_sold) == (len(units), sum(units))
        assert entry.rejected_lines == sum(
            line.file_id == entry.file_id for line in rejected
        )


def test_current_alerts_ignore_older_counts_that_come_later(
    spark, tables, stream_all, tmp_path
):
    current = stream_all(inventory.StockoutRiskStream(spark, str(tmp_path), tables))
    counts = current.drop("severity")
    assert_same_rows(
        counts, rules.latest_counts(tables["fact_inventory"]).select(*counts.columns)
    )
    alerts = rules.stockout_risk(tables).drop("category", "message")
    assert_same_rows(current.dropna(subset="severity").select(*alerts.columns), alerts)


def test_inventory_anomalies_leave_out_late_and_undated_counts(
    spark, tables, stream_all, tmp_path
):
    job = inventory.InventoryAnomalyStream(spark, str(tmp_path))
    found = stream_all(job, "load_date")
    counts = tables[job.source].distinct()
    in_time = expr("coalesce(datediff(load_date, snapshot_date) <= 7, false)")
    expected = inventory_anomalies(counts.filter(in_time)).filter("is_anomaly")
    assert_same_rows(found, expected.select(*found.columns))
    assert_same_rows(job.set_aside.read().drop("reason"), counts.filter(~in_time))


def test_a_count_within_the_week_revises_and_a_later_one_is_set_aside(
    spark, deliver, tmp_path
):
    def count(number, on_hand, loaded):
        dates = {"snapshot_date": day(number), "load_date": day(loaded)}
        return {"snapshot_id": 100 * loaded + number, "units_on_hand": on_hand} | dates

    job = inventory.InventoryAnomalyStream(spark, str(tmp_path))
    swinging = [count(number, 10 * (number % 2), number) for number in range(39)]
    assert collect_sorted(
        deliver(job, [*swinging, count(45, 40, 46)]), "snapshot_date"
    ) == [(day(45),)]
    assert deliver(job, [count(39, 20, 46), count(38, 900, 46)]).count() == 0
    assert collect_sorted(job.set_aside.read(), "snapshot_date", "reason") == [
        (day(38), "too_late")
    ]


def test_inventory_anomalies_do_not_depend_on_how_a_delivery_is_batched(
    spark, odd_rows, tmp_path
):
    jobs = [
        inventory.InventoryAnomalyStream(spark, f"{tmp_path}/{name}") for name in "ab"
    ]
    source = jobs[0].source
    landing = tmp_path / "landing"
    landing.mkdir()
    for part in range(3):
        pq.write_table(
            arrow_source(source, odd_rows[source][part::3]), landing / f"{part}.parquet"
        )
    for job, max_files in zip(jobs, (None, 1)):
        job.catch_up(str(landing), max_files)
    assert jobs[1].anomalies.notes() == {"batch": 2} and jobs[0].result().count() > 0
    assert_same_rows(*(job.result() for job in jobs))
    assert_same_rows(*(job.set_aside.read() for job in jobs))


@pytest.mark.parametrize(
    "make_job",
    [
        lambda spark, folder, _: sales.SalesDailyStream(spark, folder),
        lambda spark, folder, _: sales.SalesAnomalyStream(spark, folder),
        lambda spark, folder, _: inventory.InventoryAnomalyStream(spark, folder),
        inventory.StockoutRiskStream,
    ],
    ids=["daily sales", "sales anomalies", "inventory anomalies", "stock-out risk"],
)
def test_a_small_late_batch_writes_few_rows_and_no_checkpoint(
    spark, tables, deliver, tmp_path, monkeypatch, make_job
):
    def step(store, number, units):
        ids = {"snapshot_id": 1000 * store + number, "store_id": store, "sku_id": 1}
        dates = dict.fromkeys(["sale_date", "snapshot_date", "load_date"], day(number))
        return ids | dates | {"units_sold": units, "units_on_hand": units}

    job = make_job(spark, str(tmp_path), tables)
    monkeypatch.setattr(
        type(spark.range(1)), "checkpoint", Mock(side_effect=AssertionError)
    )
    days = {number: 500 if number == 80 else number % 3 for number in range(0, 90, 2)}
    deliver(job, [step(store, *entry) for store in range(50) for entry in days.items()])
    # The first batch after a month has closed also sets the older steps apart.
    deliver(job, [step(6, 61, 1)])
    before = count_stored_rows(tmp_path)
    assert deliver(job, [step(7, 61, 1)]).count() >= 50
    # The step itself, and its series' one or two later anomalies withdrawn and found again.
    assert 1 <= count_stored_rows(tmp_path) - before <= 1 + 2 * 2
