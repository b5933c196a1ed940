"""Declared schemas for all source tables. Schemas are never inferred at load time."""

from __future__ import annotations

from collections.abc import Mapping

# A series is one product in one store.
SERIES_KEYS = ("store_id", "sku_id")

SALES_LINE_SCHEMA = {
    "transaction_id": "bigint",
    "store_id": "bigint",
    "sku_id": "bigint",
    "sale_date": "date",
    "units_sold": "bigint",
    "unit_price_actual": "double",
    "revenue": "double",
    "is_promoted": "boolean",
    "promotion_id": "string",
}

# The ten tables that arrive as CSV extracts and feed the warehouse.
EXTRACT_SCHEMAS = {
    "raw_stores": {
        "store_id": "bigint",
        "store_name": "string",
        "region": "string",
        "city": "string",
        "state": "string",
        "store_format": "string",
        "foot_traffic_tier": "string",
        "num_aisles": "int",
        "open_date": "string",
        "sq_footage": "int",
    },
    "raw_products": {
        "sku_id": "bigint",
        "product_name": "string",
        "brand": "string",
        "category": "string",
        "subcategory": "string",
        "unit_price": "double",
        "unit_cost": "double",
        "unit_weight_g": "int",
        "shelf_life_days": "int",
        "is_perishable": "boolean",
        "supplier_id": "bigint",
        "barcode": "string",
        "pack_size": "int",
        "reorder_point": "bigint",
        "safety_stock": "int",
    },
    "raw_suppliers": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "country": "string",
        "lead_time_days_avg": "bigint",
        "lead_time_days_std": "double",
        "reliability_score": "double",
        "min_order_qty": "bigint",
        "contract_start": "string",
        "payment_terms_days": "int",
    },
    "raw_promotions": {
        "promotion_id": "string",
        "promotion_name": "string",
        "promo_type": "string",
        "start_date": "string",
        "end_date": "string",
        "discount_pct": "double",
        "sku_id": "bigint",
        "store_id": "bigint",
        "demand_lift_factor": "double",
    },
    "raw_store_layout": {
        "layout_id": "bigint",
        "store_id": "bigint",
        "aisle_id": "bigint",
        "aisle_name": "string",
        "shelf_id": "string",
        "slot_id": "bigint",
        "capacity_units": "bigint",
        "assigned_sku_id": "bigint",
        "facing_count": "bigint",
    },
    "raw_stockout_events": {
        "stockout_id": "bigint",
        "store_id": "bigint",
        "sku_id": "bigint",
        "stockout_date": "date",
        "restock_date": "date",
        "duration_days": "bigint",
        "estimated_lost_units": "bigint",
        "estimated_lost_revenue": "double",
        "root_cause": "string",
    },
    "raw_inventory_snapshots": {
        "snapshot_id": "bigint",
        "store_id": "bigint",
        "sku_id": "bigint",
        "snapshot_date": "date",
        "snapshot_time": "string",
        "units_on_hand": "bigint",
        "units_in_backroom": "bigint",
        "days_of_supply": "double",
        "expiry_nearest_date": "date",
        "load_date": "date",
    },
    "raw_replenishment_logs": {
        "replenishment_id": "bigint",
        "store_id": "bigint",
        "sku_id": "bigint",
        "replenishment_date": "date",
        "trigger_type": "string",
        "units_ordered": "bigint",
        "units_received": "bigint",
        "order_date": "date",
        "receive_date": "date",
        "lead_time_actual": "bigint",
        "replenishment_cost": "double",
        "associate_id": "string",
    },
    "raw_sales_transactions": SALES_LINE_SCHEMA | {"load_date": "date"},
    "raw_demand_forecasts": {
        "forecast_id": "bigint",
        "store_id": "bigint",
        "sku_id": "bigint",
        "forecast_date": "date",
        "forecast_units": "bigint",
        "forecast_method": "string",
        "created_at": "timestamp_ntz",
        "lower_bound_90": "bigint",
        "upper_bound_90": "bigint",
    },
}

SOURCE_SCHEMAS = EXTRACT_SCHEMAS | {
    "raw_sales_files": {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "body": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())
