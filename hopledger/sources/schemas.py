"""Declared schemas of the raw tables.

Reads always apply these schemas; types are never inferred from the files.
Money and quantities are exact decimals, dates are business dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

QTY = DecimalType(12, 3)
USD = DecimalType(12, 2)
USD_TOTAL = DecimalType(14, 2)
RUB = DecimalType(14, 2)
RUB_TOTAL = DecimalType(16, 2)
RATE = DecimalType(10, 4)
COORD = DecimalType(9, 6)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PURCHASE_ITEM = _struct(("beer_id", LongType()), ("quantity", QTY), ("price_usd", USD))
INSTALMENT = _struct(("id", LongType()), ("due_date", DateType()), ("amount_usd", USD))
SALES_ITEM = _struct(("beer_id", LongType()), ("quantity", QTY), ("price_rub", RUB))

SCHEMAS: dict[str, StructType] = {
    "brewery": _struct(
        ("id", LongType()), ("name", StringType()), ("country", StringType()),
        ("city", StringType()), ("latitude", COORD), ("longitude", COORD),
        ("founded_year", IntegerType()),
    ),
    "beer": _struct(
        ("id", LongType()), ("brewery_id", LongType()), ("style", StringType()),
        ("name", StringType()), ("alcohol_pct", DecimalType(4, 1)), ("color", StringType()),
        ("density", DecimalType(6, 3)), ("drinkability", DecimalType(3, 1)),
        ("rating", DecimalType(3, 1)), ("volume_l", DecimalType(5, 3)),
        ("container", StringType()), ("last_price_usd", USD), ("last_price_rub", RUB),
        ("wholesale_price_rub", RUB), ("retail_price_rub", RUB), ("description", StringType()),
    ),
    "warehouse": _struct(
        ("id", LongType()), ("code", StringType()), ("city", StringType()),
        ("latitude", COORD), ("longitude", COORD), ("capacity", DecimalType(12, 2)),
        ("phone", StringType()), ("manager_name", StringType()), ("contact_info", StringType()),
    ),
    "warehouse_stock": _struct(
        ("warehouse_id", LongType()), ("beer_id", LongType()), ("quantity", QTY),
    ),
    "venue": _struct(
        ("id", LongType()), ("name", StringType()), ("city", StringType()),
        ("street", StringType()), ("latitude", COORD), ("longitude", COORD),
        ("phone", StringType()), ("type", StringType()), ("status", StringType()),
    ),
    "purchase_contract": _struct(
        ("id", LongType()), ("brewery_id", LongType()), ("manager_id", LongType()),
        ("contract_date", DateType()), ("total_amount_usd", USD_TOTAL), ("exchange_rate", RATE),
        ("is_paid", BooleanType()), ("is_completed", BooleanType()),
        ("items", ArrayType(PURCHASE_ITEM, True)),
        ("payment_plan", ArrayType(INSTALMENT, True)),
    ),
    "outgoing_payment": _struct(
        ("id", LongType()), ("payment_plan_item_id", LongType()), ("accountant_id", LongType()),
        ("payment_date", DateType()), ("amount_usd", USD), ("exchange_rate", RATE),
        ("purchase_type", StringType()), ("seq", LongType()),
    ),
    "invoice_item": _struct(
        ("invoice_id", LongType()), ("contract_id", LongType()), ("warehouse_id", LongType()),
        ("invoice_date", DateType()), ("beer_id", LongType()), ("quantity", QTY),
        ("price_usd", USD), ("price_rub", RUB), ("seq", LongType()),
    ),
    "delivery_contract": _struct(
        ("id", LongType()), ("venue_id", LongType()), ("manager_id", LongType()),
        ("start_date", DateType()), ("end_date", DateType()), ("is_paid", BooleanType()),
        ("is_completed", BooleanType()), ("items", ArrayType(SALES_ITEM, True)),
    ),
    "delivery_plan_item": _struct(
        ("id", LongType()), ("contract_id", LongType()), ("beer_id", LongType()),
        ("quantity", QTY), ("planned_date", DateType()), ("is_completed", BooleanType()),
    ),
    "transfer_document_item": _struct(
        ("document_id", LongType()), ("contract_id", LongType()), ("plan_item_id", LongType()),
        ("warehouse_id", LongType()), ("sales_manager_id", LongType()),
        ("transfer_date", DateType()), ("beer_id", LongType()), ("quantity", QTY),
        ("actual_price", RUB),
    ),
    "incoming_payment": _struct(
        ("id", LongType()), ("contract_id", LongType()), ("accountant_id", LongType()),
        ("account_num", StringType()), ("amount", RUB), ("payment_date", DateType()),
        ("plan_item_ids", ArrayType(LongType(), True)),
    ),
}

# The twelve business tables in load order: catalogues first, then documents.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Identity of a row as text, used by every audit to name the offending row.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "brewery": ("id",),
    "beer": ("id",),
    "warehouse": ("id",),
    "warehouse_stock": ("warehouse_id", "beer_id"),
    "venue": ("id",),
    "purchase_contract": ("id",),
    "outgoing_payment": ("seq",),
    "invoice_item": ("seq",),
    "delivery_contract": ("id",),
    "delivery_plan_item": ("id",),
    "transfer_document_item": ("document_id", "beer_id"),
    "incoming_payment": ("id",),
}

# Allowed values of the two enumerations.
VENUE_TYPES = ("bar", "pub", "brasserie", "club", "shop")
PURCHASE_TYPES = ("initiative", "order", "stock_balance")
