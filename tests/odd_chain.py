"""Generate edge-case test data for a small synthetic retail chain.

The tables contain nulls in every nullable column, duplicates, inventory recounts, late-arriving
records, orphan keys, returns, ties and strings that exercise CSV quoting and escaping.
"""

from __future__ import annotations

import random
from datetime import datetime, time, timedelta
from itertools import count

from gondola.sources.schemas import SALES_LINE_SCHEMA, SOURCE_SCHEMAS
from tests.support import day

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "cheese"',
    '"',
    '""',
    "back\\slash\\",
    "\\N",
    "null",
    "#hash",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "tab\there",
    'nul\0"quote',
    "Épicerie 寿司 🛒",
    "0012",
]
DATE_TEXTS = ["2020-02-29", " 2019-05-01 ", "2018-07-04 09:30:00"]
DATE_TEXTS += ["2021-02-30", "TBD", "2020-1-5", ""]
CATEGORIES = ["Dairy", "Dairy ", "Épicerie", "dairy"]
MALFORMED_FIELDS = ["", "n/a", " 1", '"4,50"', '"open', "1,2", "1e3"]
STORES = [1, 2, 3, 99]
SKUS = [10, 11, 12, 13, 999]
LAST_DAY = 364


class DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = count(1)

    def pick(self, *options):
        return self.random.choice(options)

    def row(self, table: str, *values, null_rate: float = 0.03) -> dict:
        """Build a row from values in schema order, randomly setting nullable columns to null."""
        non_nullable = {next(iter(SOURCE_SCHEMAS[table])), "load_date"} - {
            "replenishment_id"
        }
        return {
            name: (
                value
                if name in non_nullable or self.random.random() > null_rate
                else None
            )
            for name, value in zip(SOURCE_SCHEMAS[table], values, strict=True)
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 12)
        self.random.shuffle(rows)
        return rows

    def loaded(self, day_offset: int):
        return day(day_offset + self.pick(*[1] * 12, 0, 3, 7, 8, 90))

    def series_days(self, max_sample_rate: float, first: int = 130):
        for store in STORES:
            for sku in SKUS:
                sample_rate = max_sample_rate * self.pick(0.2, 0.6, 1.0)
                for day_offset in range(first, LAST_DAY + 1):
                    if self.random.random() < sample_rate:
                        yield store, sku, day_offset


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    gen = DataGenerator(seed)
    sales = list(_sales(gen))
    fact_tables = {
        "raw_sales_transactions": sales,
        "raw_inventory_snapshots": list(_snapshots(gen)),
        "raw_replenishment_logs": list(_orders(gen)),
        "raw_stockout_events": list(_stockouts(gen)),
        "raw_store_layout": list(_layout(gen)),
        "raw_promotions": list(_promotions(gen)),
        "raw_demand_forecasts": list(_forecasts(gen)),
    }
    tables = {name: gen.with_copies(rows) for name, rows in fact_tables.items()}
    return (
        tables
        | _master_tables(gen)
        | {"raw_sales_files": list(_sales_files(gen, sales))}
    )


def _master_tables(gen: DataGenerator) -> dict[str, list[dict]]:
    pick = gen.pick
    stores = [
        gen.row(
            "raw_stores",
            store_id,
            text,
            pick("North", "South", None),
            text,
            "XX",
            pick("Big", "Small"),
            pick("High", "high", "Low"),
            4,
            DATE_TEXTS[store_id % len(DATE_TEXTS)],
            900,
        )
        for store_id, text in enumerate(EDGE_CASE_STRINGS, 1)
    ]
    products = [
        gen.row(
            "raw_products",
            sku,
            text,
            text,
            CATEGORIES[sku % len(CATEGORIES)],
            "misc",
            3.0,
            pick(1.25, 2.1, 3.5),
            100,
            7,
            sku % 2 == 0,
            sku - 9,
            "0012",
            6,
            pick(5, 20),
            3,
            null_rate=0.0 if sku < 13 else 0.2,
        )
        for sku, text in enumerate(EDGE_CASE_STRINGS, 10)
    ]
    supplier_specs = [
        (1, "Acme", 4, 0.85),
        (2, "Acme", 14, 0.8),
        (3, None, 15, None),
        (5, "Zed", None, 0.9),
    ]
    suppliers = [
        gen.row(
            "raw_suppliers",
            supplier_id,
            name,
            "XX",
            lead_days,
            1.0,
            score,
            6,
            pick(*DATE_TEXTS),
            30,
            null_rate=0.0,
        )
        for supplier_id, name, lead_days, score in supplier_specs
    ]
    return {"raw_stores": stores, "raw_products": products, "raw_suppliers": suppliers}


def _sales(gen: DataGenerator):
    for store, sku, day_offset in gen.series_days(0.3, first=-120):
        for _ in range(gen.pick(1, 1, 3)):
            units = gen.pick(*[2, 3, 4, 5] * 6, 0, -1, 60)
            price = gen.pick(1.99, 2.5, 3.0)
            yield gen.row(
                "raw_sales_transactions",
                next(gen.ids),
                store,
                sku,
                day(day_offset),
                units,
                price,
                units * price,
                gen.pick(True, False, False),
                "P1",
                gen.loaded(day_offset),
            )


def _snapshots(gen: DataGenerator):
    for store, sku, day_offset in gen.series_days(0.7):
        for _ in range(gen.pick(1, 1, 1, 2)):
            on_hand = gen.pick(*[0, 0, 4, 5, 9, 12, 21] * 4, -2, 300)
            yield gen.row(
                "raw_inventory_snapshots",
                next(gen.ids),
                store,
                sku,
                day(day_offset),
                "21:00:00",
                on_hand,
                gen.pick(0, 3, 8),
                gen.pick(0.25, 0.75, 2.25, 4.0, 14.5, 999.0),
                gen.pick(None, day(day_offset - 1), day(day_offset + 4)),
                gen.loaded(day_offset),
            )


def _orders(gen: DataGenerator):
    for store, sku, day_offset in gen.series_days(0.06):
        ordered = gen.pick(0, 8, 16, 40)
        lead_days = gen.pick(2, 5, 9, 30)
        yield gen.row(
            "raw_replenishment_logs",
            next(gen.ids),
            store,
            sku,
            day(day_offset),
            gen.pick("Emergency", "emergency", "Emergency ", "Scheduled"),
            ordered,
            max(ordered + gen.pick(0, 0, -3, -1, 2), 0),
            day(day_offset - lead_days),
            day(day_offset),
            lead_days,
            gen.pick(4.0, 17.35, 80.1),
            "A1",
        )


def _stockouts(gen: DataGenerator):
    for store, sku, day_offset in gen.series_days(0.04):
        event_id = next(gen.ids)
        for duration in gen.pick([3], [9], [None], [None, 4], [2, 2], [1, 60]):
            restock_date = day(duration and day_offset + duration)
            yield gen.row(
                "raw_stockout_events",
                event_id,
                store,
                sku,
                day(day_offset),
                restock_date,
                duration,
                gen.pick(1, 12),
                gen.pick(2.5, 99.9),
                gen.pick("Delay", "delay"),
            )


def _layout(gen: DataGenerator):
    for _ in range(120):
        yield gen.row(
            "raw_store_layout",
            next(gen.ids),
            gen.pick(*STORES, 4, 5),
            1,
            gen.pick(*EDGE_CASE_STRINGS),
            "A1",
            gen.pick(1, 2, 3),
            gen.pick(0, 4, 8, 16, 200),
            gen.pick(*SKUS, 20, None),
            gen.pick(0, 1, 3),
        )


def _promotions(gen: DataGenerator):
    for store, sku, day_offset in gen.series_days(0.03):
        end_date = gen.pick(
            *(f"{day(day_offset + days)}" for days in (-2, 0, 6, 45)),
            "9999-12-31",
            "TBD",
        )
        yield gen.row(
            "raw_promotions",
            f"P{next(gen.ids)}",
            gen.pick(*EDGE_CASE_STRINGS),
            "Cut",
            gen.pick("{}", " {} ", "{} 00:00:00").format(day(day_offset)),
            end_date,
            0.2,
            sku,
            store,
            1.5,
        )


def _forecasts(gen: DataGenerator):
    for store, sku, day_offset in gen.series_days(0.05):
        for _ in range(gen.pick(1, 3)):
            created_at = datetime.combine(
                day(day_offset - gen.pick(0, 1, 7)), time(23, 59, 59, 999_999)
            )
            yield gen.row(
                "raw_demand_forecasts",
                next(gen.ids),
                store,
                sku,
                day(day_offset),
                gen.pick(0, 3, 9),
                gen.pick("smooth", "Smooth"),
                created_at,
                gen.pick(0, 4),
                gen.pick(2, 12),
            )


def _sales_files(gen: DataGenerator, sales: list[dict]):
    """Yield sales file records with deliberately malformed CSV content."""
    for file_id in range(1, 25):
        header = gen.random.sample([*SALES_LINE_SCHEMA, "note"], gen.pick(7, 10, 10))
        lines = [gen.pick(str.upper, str.lower)(",".join(header))]
        for sale in gen.random.choices(sales[:40], k=gen.pick(0, 5, 12)):
            record = dict(
                sale, note=gen.pick('"a, ""b"""', "c\\d"), units_sold=gen.pick(1, "+2")
            )
            record["transaction_id"] += gen.pick(0, 5_000_000_000)
            if gen.random.random() < 0.3:
                record[gen.pick(*header)] = gen.pick(*MALFORMED_FIELDS)
            lines.append(
                ",".join(
                    "" if record[name] is None else str(record[name]) for name in header
                )
            )
            lines += gen.pick([], [], [], [""])
        line_end = gen.pick("\n", "\r\n")
        body = (
            gen.pick("", "\N{BYTE ORDER MARK}")
            + line_end.join(lines)
            + gen.pick("", line_end)
        )
        yield {
            "file_id": file_id,
            "file_name": f"sales_{file_id}.csv",
            "arrived_at": datetime(2025, 6, 1) + timedelta(gen.pick(0, 10, 20)),
            "body": {1: None, 2: ""}.get(file_id, body),
        }
