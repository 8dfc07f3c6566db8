"""The normalised load: the valid rows as dictionaries, addresses, document headers, lines and links.

The raw tables repeat a document's header on every line, keep lines in lists and write countries, styles and addresses
as text. Here each fact has one row of its own, and every key and reference holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.ordering import dense_sequence
from hopledger.operators import quality
from hopledger.operators.pricing import document_totals
from hopledger.plans.load import quarantine_table
from hopledger.sources.schemas import RUB_TOTAL, USD_TOTAL
from hopledger.sources.snapshot import publish, write_snapshot

# Tables in the order of their references: each refers to tables of earlier levels only.
LEVELS = (
    ("brewery", "warehouse", "venue"),
    ("beer",),
    ("warehouse_stock", "purchase_contract", "delivery_contract"),
    ("outgoing_payment", "invoice_item", "delivery_plan_item"),
    ("transfer_document_item", "incoming_payment"),
)

# Line tables: the document's id and the columns that all of its lines must share.
HEADERS = {
    "invoice_item": ("invoice_id", ("contract_id", "warehouse_id", "invoice_date")),
    "transfer_document_item": ("document_id", ("contract_id", "plan_item_id", "warehouse_id", "sales_manager_id", "transfer_date")),
}

ADDRESS = ("city", "street", "latitude", "longitude")
# Numbered texts are spread over 4096 ranges of their hash.
HASH_RANGE = 1 << 52


def lost_values(spark: SparkSession, rows: dict[str, DataFrame], kept: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """Per table and column, or list field, of ``rows`` that names rows which ``kept`` lacks: those values ``v``.

    Columns that name no such row have no entry. Each entry is written by itself, so that Spark knows how small it is.
    """
    if not kept:
        return {}
    missing = quality.missing_references(kept, rows, None)
    lost = {(name, column): missing.where((F.col("table_name") == name) & (F.col("detail") == column)).select("v")
            for name, column in quality.broken_columns(missing)}
    written = publish(spark, "lost-values", {"-".join(place): values for place, values in lost.items()}) if lost else {}
    return {place: written["-".join(place)] for place in lost}


def lost_references(name: str, df: DataFrame, lost: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``df`` with ``reasons``: its columns, or list fields, that hold one of their ``lost`` values."""
    columns, reasons = df.columns, []
    for child, column, _, _ in quality.REFERENCES:
        if child != name or (name, column) not in lost:
            continue
        values, flag = lost[name, column], f"_lost{len(reasons)}"
        if column in quality.LISTED:
            named = df.select("id", F.explode(column).alias("v")).join(values, "v", "left_semi")
            df = df.join(named.select("id", F.lit(True).alias(flag)).distinct(), "id", "left")
        else:
            df = df.join(values.select(F.col("v").alias(column), F.lit(True).alias(flag)), column, "left")
        reasons.append(F.when(F.col(flag), f"reference:{column}"))
    found = F.array_compact(F.array(*reasons)) if reasons else F.array()
    return df.select(*columns, found.cast("array<string>").alias("reasons"))


def one_header(name: str, df: DataFrame) -> DataFrame:
    """``df`` with the reason ``header`` added to lines left whose document has lines with another header."""
    document, columns = HEADERS[name]
    header = F.struct(*columns)
    mixed = (df.where("size(reasons) = 0").groupBy(document).agg(F.min(header).alias("least"), F.max(header).alias("most"))
             .where("not least <=> most").select(document, F.lit(True).alias("_mixed")))
    # Such documents are few; written first, they reach the lines without a shuffle of all lines.
    mixed = publish(df.sparkSession, "mixed-documents", {name: mixed})[name]
    reasons = F.when(F.col("_mixed") & (F.size("reasons") == 0), F.array(F.lit("header"))).otherwise(F.col("reasons"))
    return df.join(mixed, document, "left").select(*[c for c in df.columns if c != "reasons"], reasons.alias("reasons"))


def consistent_rows(spark: SparkSession, valid: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """``(kept, dropped)``: rows whose references all lead to kept rows, and the others with their reasons.

    References never run in circles, so one pass from the catalogues to the documents finds all. Each level is written
    before the next one reads it.
    """
    kept: dict[str, DataFrame] = {}
    dropped: dict[str, DataFrame] = {}
    for level in LEVELS:
        lost = lost_values(spark, {name: valid[name] for name in level}, kept)
        checked = {name: lost_references(name, valid[name], lost) for name in level}
        checked |= {name: one_header(name, checked[name]) for name in level if name in HEADERS}
        for name, df in publish(spark, "linked-rows", checked).items():
            kept[name] = df.where("size(reasons) = 0").drop("reasons")
            dropped[name] = df.where("size(reasons) > 0")
    return kept, dropped


def numbered(values: DataFrame) -> DataFrame:
    """Distinct rows with an ``id`` from 1. The same rows always get the same ids."""
    hashed = values.distinct().withColumn("_hash", F.xxhash64(*values.columns))
    return dense_sequence(hashed, "_hash", 0, "id", HASH_RANGE, tuple(values.columns)).select("id", *values.columns)


def _address(df: DataFrame) -> list:
    """The address columns of a table; one without streets has NULL there."""
    return [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in ADDRESS]


def _with_address(df: DataFrame, address: DataFrame) -> DataFrame:
    """``df`` with ``address_id``, NULL for rows without a city."""
    known = address.select(F.col("id").alias("address_id"), *[F.col(c).alias(f"_{c}") for c in ADDRESS])
    placed = df if "street" in df.columns else df.withColumn("street", F.lit(None).cast("string"))
    same = reduce(lambda a, b: a & b, [placed[c].eqNullSafe(known[f"_{c}"]) for c in ADDRESS])
    return placed.join(known, same, "left")


def _lines(contracts: DataFrame, column: str) -> DataFrame:
    """One row per element of a contract's list; empty elements are no lines."""
    return contracts.select(F.col("id").alias("contract_id"), F.explode(column).alias("line")).where("line is not null").select("contract_id", "line.*")


def _headers(lines: DataFrame, name: str) -> DataFrame:
    """One row per document of a line table."""
    document, columns = HEADERS[name]
    return lines.select(F.col(document).alias("id"), *columns).distinct()


def normalise(spark: SparkSession, t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The 22 normalised tables of consistent raw tables."""
    places = [t[name].select(*_address(t[name])) for name in ("brewery", "warehouse", "venue")]
    made = publish(spark, "dictionaries", {
        "country": numbered(t["brewery"].select(F.col("country").alias("name"))),
        "beer_style": numbered(t["beer"].select(F.col("style").alias("name"))),
        "address": numbered(reduce(DataFrame.unionByName, places).where("city is not null")),
        "delivery_plan": dense_sequence(t["delivery_plan_item"].groupBy("contract_id").agg(F.every("is_completed").alias("is_completed")),
                                        "contract_id", 0, "id").select("id", "contract_id", "is_completed"),
    })
    country = made["country"].select(F.col("id").alias("country_id"), F.col("name").alias("country"))
    style = made["beer_style"].select(F.col("id").alias("style_id"), F.col("name").alias("style"))
    plan = made["delivery_plan"].select(F.col("id").alias("plan_id"), "contract_id")
    rates = t["purchase_contract"].select(F.col("id").alias("contract_id"), "exchange_rate")
    totals = document_totals(t["invoice_item"].join(rates, "contract_id"), "invoice_id", "price_usd", "exchange_rate").select(
        F.col("invoice_id").alias("id"), F.col("total").cast(USD_TOTAL).alias("total_usd"), F.col("total_converted").cast(RUB_TOTAL).alias("total_rub"))
    beer = t["beer"].join(style, "style")
    return made | {
        "brewery": _with_address(t["brewery"], made["address"]).join(country, "country").select("id", "name", "country_id", "address_id", "founded_year"),
        "beer": beer.select("id", "brewery_id", "style_id", *[c for c in t["beer"].columns if c not in ("id", "brewery_id", "style")]),
        "warehouse": _with_address(t["warehouse"], made["address"]).select("id", "code", "address_id", "capacity", "phone", "manager_name", "contact_info"),
        "warehouse_stock": t["warehouse_stock"],
        "venue": _with_address(t["venue"], made["address"]).select("id", "name", "address_id", "phone", "type", "status"),
        "purchase_contract": t["purchase_contract"].drop("items", "payment_plan"),
        "purchase_contract_item": _lines(t["purchase_contract"], "items"),
        "payment_plan_item": _lines(t["purchase_contract"], "payment_plan").select("id", "contract_id", "due_date", "amount_usd"),
        "outgoing_payment": t["outgoing_payment"].drop("seq"),
        "invoice": _headers(t["invoice_item"], "invoice_item").join(totals, "id"),
        "invoice_item": t["invoice_item"].select("invoice_id", "beer_id", "quantity", "price_usd", "price_rub"),
        "delivery_contract": t["delivery_contract"].drop("items"),
        "delivery_contract_item": _lines(t["delivery_contract"], "items"),
        "delivery_plan_item": t["delivery_plan_item"].join(plan, "contract_id").select("id", "plan_id", "beer_id", "quantity", "planned_date", "is_completed"),
        "incoming_payment": t["incoming_payment"].drop("plan_item_ids"),
        "incoming_payment_item": t["incoming_payment"].select(F.col("id").alias("payment_id"), F.explode(F.array_distinct("plan_item_ids")).alias("plan_item_id"))
        .where("plan_item_id is not null"),
        "transfer_document": _headers(t["transfer_document_item"], "transfer_document_item"),
        "transfer_document_item": t["transfer_document_item"].select("document_id", "beer_id", "quantity", "actual_price"),
    }


def load_normalised(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, as_of="2026-06-30") -> DataFrame:
    """Audit the raw tables and write the normalised ones under ``out_root``; returns the rows written per table.

    Rows that the audit quarantines, and valid rows dropped because they refer to such rows or disagree on their
    document's header, are written as ``set_aside`` with their reasons.
    """
    _, valid, bad, _ = quality.integrity_audit(tables, as_of)
    kept, dropped = consistent_rows(spark, valid)
    publish(spark, "set-aside", {"set_aside": quarantine_table(bad).unionByName(quarantine_table(dropped))})
    written = write_snapshot(spark, normalise(spark, kept), out_root)
    return spark.createDataFrame(list(written.items()), "table_name string, rows bigint")
