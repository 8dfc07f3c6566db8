"""Ready-to-run jobs: each reads the tables it needs from a data folder and
returns its result as a DataFrame, with the business's standard parameters.

These are the entry points a scheduler calls; the operators they wrap take
DataFrames and explicit parameters for any other use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.dates import date_lit
from hopledger.functions.ordering import dense_sequence

from hopledger.operators import (
    admission,
    conform,
    dispatch,
    forecast,
    imports,
    maintenance,
    matching,
    pricing,
    purchasing,
    quality,
    reports,
    routing,
    shipments,
    sketches,
    statements,
    status,
    stock,
)
from hopledger.plans import cycles, merge, normalised, reporting
from hopledger.plans import load as load_plan
from hopledger.session import checkpoint_root, new_work_dir
from hopledger.sources import snapshot
from hopledger.sources.schemas import TABLES
from hopledger.sources.snapshot import publish
from hopledger.sources.tables import load, table_path
from hopledger.streaming import jobs as streams

# Standard reporting parameters: the start of the sales period and the report date.
SINCE = "2026-01-01"
AS_OF = "2026-06-30"


def sales_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: revenue and units since the period start, stock and days of cover."""
    return reports.sales_stock_cover(
        load(spark, data_dir, "beer"), load(spark, data_dir, "transfer_document_item"),
        load(spark, data_dir, "warehouse_stock"), SINCE, AS_OF)


def reorder_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose stock runs out within two weeks at the recent sales rate."""
    return reports.reorder_candidates(
        load(spark, data_dir, "beer"), load(spark, data_dir, "transfer_document_item"),
        load(spark, data_dir, "warehouse_stock"), SINCE, AS_OF, 14)


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product profitability with the formulas as the business defined them."""
    return reports.product_profitability(
        load(spark, data_dir, "beer"), load(spark, data_dir, "invoice_item"),
        load(spark, data_dir, "transfer_document_item"), corrected=False)


def product_profitability_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product profitability with profit and efficiency based on cost of sales."""
    return reports.product_profitability(
        load(spark, data_dir, "beer"), load(spark, data_dir, "invoice_item"),
        load(spark, data_dir, "transfer_document_item"), corrected=True)


def payables_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier name: overdue roubles and roubles due in the next three days."""
    return reports.payables_calendar(
        load(spark, data_dir, "brewery"), load(spark, data_dir, "purchase_contract"),
        load(spark, data_dir, "outgoing_payment"), AS_OF)


def product_supply_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: stock, contracting venues, receipt dates and last receipt price."""
    return reports.product_supply_profile(
        load(spark, data_dir, "beer"), load(spark, data_dir, "warehouse_stock"),
        load(spark, data_dir, "delivery_contract"), load(spark, data_dir, "invoice_item"))


def customer_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: revenue, units and whether purchases paused for over 90 days."""
    return reports.customer_sales_gaps(
        load(spark, data_dir, "venue"), load(spark, data_dir, "delivery_contract"),
        load(spark, data_dir, "transfer_document_item"), SINCE, 90)


def venue_sale_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pause between consecutive sale days of each venue."""
    return reports.venue_sale_day_gaps(
        load(spark, data_dir, "delivery_contract"),
        load(spark, data_dir, "transfer_document_item"), SINCE)


def last_receipt_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and warehouse: latest receipt date and prices paid on it."""
    return reports.last_receipt_price(load(spark, data_dir, "invoice_item"))


def overdue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan items past their date without full shipment."""
    return reports.overdue_deliveries(
        load(spark, data_dir, "delivery_plan_item"), load(spark, data_dir, "transfer_document_item"),
        load(spark, data_dir, "delivery_contract"), AS_OF)


def instalment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier instalment: paid, owed, status and overdue flag."""
    return reports.instalment_balance(
        load(spark, data_dir, "purchase_contract"), load(spark, data_dir, "outgoing_payment"), AS_OF)


def venue_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: contracted, prepaid, shipped and unpaid roubles."""
    return reports.venue_receivables(
        load(spark, data_dir, "delivery_contract"), load(spark, data_dir, "incoming_payment"),
        load(spark, data_dir, "transfer_document_item"))


def monthly_financial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: roubles paid to suppliers, received from venues, and the net."""
    return reports.monthly_financial_report(
        load(spark, data_dir, "outgoing_payment"), load(spark, data_dir, "incoming_payment"))


def supplier_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery and month: goods received in USD and roubles."""
    return reports.supplier_spend_by_month(
        load(spark, data_dir, "invoice_item"), load(spark, data_dir, "purchase_contract"))


# Prices, totals and plans -------------------------------------------------




def _write_decisions(spark: SparkSession, purpose: str, decisions: DataFrame) -> DataFrame:
    """Write decisions once, what they accept and what they reject in folders of their own."""
    return publish(spark, purpose, {"decisions": decisions}, by="accepted")["decisions"]


def _write_flags(spark: SparkSession, name: str, table: DataFrame, status_rows: DataFrame, key: str, flags: list[str]) -> DataFrame:
    """Write status rows, and the table with its flags taken from them."""
    found = publish(spark, f"{name}-status", {"status": status_rows})["status"]
    flagged = maintenance.update_by_key(table, found.withColumnRenamed(key, "id"), ["id"], flags).drop("changed")
    publish(spark, name, {name: flagged})
    return found


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rouble, wholesale and retail prices of each product at 90 roubles per dollar."""
    return pricing.price_ladder(load(spark, data_dir, "beer"), "90.0000")


def refresh_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last purchase prices of each product from the latest contract listing it."""
    beer = load(spark, data_dir, "beer")
    priced = publish(spark, "catalogue", {"beer": pricing.refresh_catalog_prices(beer, load(spark, data_dir, "purchase_contract"))})["beer"]
    return priced.select("id", "last_price_usd", "last_price_rub", "wholesale_price_rub",
             "retail_price_rub", "source_contract_id").withColumnRenamed("id", "beer_id")


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD and rouble totals of each goods receipt."""
    return pricing.receipt_totals(load(spark, data_dir, "invoice_item"),
                                  load(spark, data_dir, "purchase_contract"))


def contract_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase contracts whose stated total disagrees with their lines."""
    return pricing.contract_total_check(load(spark, data_dir, "purchase_contract"))


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard two-instalment plan of each purchase contract."""
    return pricing.payment_schedule(load(spark, data_dir, "purchase_contract"), (30, 60))


def price_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-contract lines priced at the catalogue wholesale price."""
    return pricing.price_sales_lines(load(spark, data_dir, "delivery_contract"),
                                     load(spark, data_dir, "beer"))


def prepayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full prepayment per sales contract, covering all its plan items."""
    dc = load(spark, data_dir, "delivery_contract")
    due = pricing.prepayments(dc, load(spark, data_dir, "delivery_plan_item"))
    top = load(spark, data_dir, "incoming_payment").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    paid = publish(spark, "prepayments", {"payments": dense_sequence(due, "contract_id", F.lit(top), "id")})["payments"]
    flags = paid.select(F.col("contract_id").alias("id"), F.lit(True).alias("is_paid")).distinct()
    publish(spark, "prepaid", {
        "payment_items": paid.select(F.col("id").alias("payment_id"), F.explode("plan_item_ids").alias("plan_item_id")),
        "delivery_contract": maintenance.update_by_key(dc, flags, ["id"], ["is_paid"]).drop("changed")})
    return paid.select(due.columns)


def rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD/RUB rate in force on each day of the business calendar."""
    return pricing.rate_as_of(load(spark, data_dir, "outgoing_payment"), "2024-01-01", AS_OF)


def current_wholesale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue repriced at the rate in force on the report date."""
    return pricing.current_wholesale_prices(load(spark, data_dir, "beer"),
                                            load(spark, data_dir, "outgoing_payment"), AS_OF)


def receive_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock snapshot plus all received quantities."""
    received = stock.receive_stock(load(spark, data_dir, "warehouse_stock"),
                                   load(spark, data_dir, "invoice_item"))
    return publish(spark, "stock", {"warehouse_stock": received})["warehouse_stock"]


def issue_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock snapshot minus shipped quantities, never below zero."""
    issued = stock.issue_stock(load(spark, data_dir, "warehouse_stock"),
                               load(spark, data_dir, "transfer_document_item"))
    return publish(spark, "stock", {"warehouse_stock": issued})["warehouse_stock"]


def stock_ledger_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock from replaying all receipts and shipments in date order."""
    return stock.stock_ledger_balance(load(spark, data_dir, "invoice_item"),
                                      load(spark, data_dir, "transfer_document_item"))


def purchase_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and completed status of each purchase contract."""
    pc = load(spark, data_dir, "purchase_contract")
    found = status.purchase_status(pc, load(spark, data_dir, "outgoing_payment"), load(spark, data_dir, "invoice_item"))
    return _write_flags(spark, "purchase_contract", pc, found, "contract_id", ["is_paid", "is_completed"])


def plan_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion of each delivery plan item from its shipments."""
    dpi = load(spark, data_dir, "delivery_plan_item")
    found = status.plan_item_status(dpi, load(spark, data_dir, "transfer_document_item"))
    return _write_flags(spark, "delivery_plan_item", dpi, found, "plan_item_id", ["is_completed"])


def sales_contract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan, payment and completion status of each sales contract."""
    dc = load(spark, data_dir, "delivery_contract")
    found = status.sales_contract_status(
        dc, load(spark, data_dir, "delivery_plan_item"),
        load(spark, data_dir, "transfer_document_item"), load(spark, data_dir, "incoming_payment"))
    return _write_flags(spark, "delivery_contract", dc, found, "contract_id", ["is_paid", "is_completed"])


# Admission rules -------------------------------------------------------------


def admit_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines admitted in arrival order against ordered quantities."""
    return _write_decisions(spark, "receipt-lines", admission.admit_receipt_lines(
        load(spark, data_dir, "invoice_item"), load(spark, data_dir, "purchase_contract")))


def contract_receipt_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase-contract product: ordered, admitted and remaining quantity."""
    return admission.contract_receipt_balance(load(spark, data_dir, "purchase_contract"),
                                              load(spark, data_dir, "invoice_item"))


def settle_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier payments admitted in arrival order against contract totals."""
    pc = load(spark, data_dir, "purchase_contract")
    decided = _write_decisions(spark, "payments", admission.settle_payments(load(spark, data_dir, "outgoing_payment"), pc))
    publish(spark, "purchase_contract", {"purchase_contract": admission.update_paid_flags(pc, decided).drop("changed")})
    return decided


def update_paid_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase contracts with is_paid overwritten from the payment settlement."""
    pc = load(spark, data_dir, "purchase_contract")
    decisions = admission.settle_payments(load(spark, data_dir, "outgoing_payment"), pc)
    updated = publish(spark, "purchase_contract", {"purchase_contract": admission.update_paid_flags(pc, decisions)})
    return updated["purchase_contract"].select("id", "is_paid", "changed")


def post_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods receipts validated against their contracts and priced in roubles."""
    decisions, lines = admission.post_receipts(load(spark, data_dir, "invoice_item"),
                                               load(spark, data_dir, "purchase_contract"),
                                               load(spark, data_dir, "warehouse"))
    publish(spark, "receipt-postings", {"lines": lines})
    return _write_decisions(spark, "receipts", decisions)


def plan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated delivery plans for sales contracts that have none yet."""
    dc = load(spark, data_dir, "delivery_contract")
    dpi = load(spark, data_dir, "delivery_plan_item")
    decisions, items = admission.plan_deliveries(admission.plan_requests(dc, 14), dc, dpi)
    top = dpi.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    planned = dense_sequence(items, "contract_id", F.lit(top), "id", then_by=("line_no", "item_no"))
    written = publish(spark, "delivery-plans", {"planned": planned, "rejected": decisions.where("not accepted")})
    return written["planned"].select(items.columns)


def post_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment lines posted against the prepaid delivery plan; writes the stock and the plan that result."""
    stored_stock, dpi = load(spark, data_dir, "warehouse_stock"), load(spark, data_dir, "delivery_plan_item")
    decided = _write_decisions(spark, "shipments", shipments.post_shipments(
        load(spark, data_dir, "transfer_document_item"), dpi, load(spark, data_dir, "incoming_payment")))
    publish(spark, "shipped", {"warehouse_stock": stock.issue_stock(stored_stock, decided.where("accepted"), repeats=False),
                               "delivery_plan_item": shipments.completed_plan(dpi, decided)})
    return decided


def match_prepayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned deliveries that each venue payment pays for."""
    links = matching.match_prepayments(load(spark, data_dir, "incoming_payment"), load(spark, data_dir, "delivery_plan_item"),
                                       load(spark, data_dir, "delivery_contract"))
    return publish(spark, "payment-links", {"links": links})["links"]


def plan_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouses that ship each open delivery, earliest deliveries first."""
    return dispatch.plan_dispatch(*(load(spark, data_dir, name) for name in (
        "delivery_plan_item", "transfer_document_item", "delivery_contract", "venue", "warehouse", "warehouse_stock")))


def import_purchase_contracts(texts: DataFrame) -> DataFrame:
    """Purchase contracts from JSON texts; writes the accepted ones as a table and the rejected texts as they came."""
    spark = texts.sparkSession
    decided = publish(spark, "contract-texts", {"decisions": imports.import_rows(texts, "purchase_contract", AS_OF)})["decisions"]
    publish(spark, "imported-contracts", {"purchase_contract": decided.where("accepted").drop("accepted", "reason", "text"),
                                          "rejected": decided.where("not accepted").select("id", "text", "reason")})
    return decided.drop("text")


def draft_purchase_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods to buy for open deliveries, written as one draft purchase contract per brewery."""
    pc = load(spark, data_dir, "purchase_contract")
    goods = purchasing.goods_to_buy(*(load(spark, data_dir, name) for name in ("beer", "delivery_plan_item", "transfer_document_item", "warehouse_stock")),
                                    pc, load(spark, data_dir, "invoice_item"))
    goods = publish(spark, "goods-to-buy", {"goods": goods})["goods"]
    publish(spark, "draft-contracts", purchasing.draft_contracts(goods, pc, load(spark, data_dir, "outgoing_payment"), AS_OF))
    return goods


# Integrity audits ------------------------------------------------------------------

def _all_tables(spark: SparkSession, data_dir: str, names=TABLES) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in names}


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and list elements leaving a required column empty."""
    return quality.check_required(_all_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one distinct row."""
    return quality.check_unique(_all_tables(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to rows that do not exist."""
    return quality.check_references(_all_tables(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking sign, range and date-order rules."""
    return quality.check_rules(_all_tables(spark, data_dir), AS_OF)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumeration values outside their allowed lists."""
    return quality.check_domain(_all_tables(spark, data_dir, ("venue", "outgoing_payment")))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows read, repeats, quarantined and valid rows, and violations. The audit writes the rows themselves."""
    summary, _, _, findings = quality.integrity_audit(_all_tables(spark, data_dir), AS_OF)
    return publish(spark, "integrity-audit", {"violations": findings, "summary": summary})["summary"]


# Housekeeping, sketches and routing -------------------------------------------------


def load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment lines read with the declared schema; fails on a schema mismatch."""
    return load(spark, data_dir, "transfer_document_item")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows per table."""
    return maintenance.table_counts(_all_tables(spark, data_dir))


def feed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each feed table."""
    return maintenance.feed_repeats(_all_tables(
        spark, data_dir, ("outgoing_payment", "invoice_item", "transfer_document_item")))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows dated well before dates already seen earlier in arrival order."""
    return maintenance.late_arrivals(load(spark, data_dir, "outgoing_payment"),
                                     load(spark, data_dir, "invoice_item"), 14)


def resolve_brewery_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier names resolved to ids by exact match."""
    return maintenance.resolve_brewery_names(load(spark, data_dir, "brewery"))


def assign_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ids for new prepayments, passed on to their plan-item links."""
    new = pricing.prepayments(load(spark, data_dir, "delivery_contract"),
                              load(spark, data_dir, "delivery_plan_item"))
    return maintenance.assign_payment_ids(new, load(spark, data_dir, "incoming_payment"))


def approx_venue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct venues per product and month."""
    return sketches.approx_venue_reach(load(spark, data_dir, "transfer_document_item"),
                                       load(spark, data_dir, "delivery_contract"))


def approx_active_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active venues per month."""
    return sketches.approx_active_venues(load(spark, data_dir, "transfer_document_item"),
                                         load(spark, data_dir, "delivery_contract"))


def shipment_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile selling price per product."""
    return sketches.shipment_price_quantiles(load(spark, data_dir, "transfer_document_item"))


def nearest_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest warehouse with room for every located venue and brewery."""
    checkpoint_root(spark)
    return routing.nearest_warehouse(load(spark, data_dir, "venue"), load(spark, data_dir, "brewery"),
                                     load(spark, data_dir, "warehouse"),
                                     load(spark, data_dir, "warehouse_stock"))


# Table maintenance with writes ---------------------------------------------------------


RECEIPT_LINE_COLUMNS = ["seq", "invoice_id", "contract_id", "warehouse_id", "invoice_date", "beer_id",
                        "quantity", "price_usd", "price_rub"]


def append_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted receipt lines after appending the newly admitted ones.

    Lines admitted before the period start form the posted table; the later
    admitted lines are appended as new files only, and a repeated append of
    the same lines adds nothing.
    """
    accepted = admission.accepted_receipt_lines(load(spark, data_dir, "invoice_item"),
                                                load(spark, data_dir, "purchase_contract"))
    accepted = publish(spark, "accepted-receipt-lines", {"lines": accepted.select(*RECEIPT_LINE_COLUMNS)})["lines"]
    path = new_work_dir(spark, "posted-receipt-lines") + "/invoice_item_posted"
    before = date_lit(SINCE)
    snapshot.append_new(spark, accepted.where(F.col("invoice_date") < before), path, ["seq"])
    fresh = accepted.where(F.col("invoice_date") >= before)
    snapshot.append_new(spark, fresh, path, ["seq"])
    snapshot.append_new(spark, fresh, path, ["seq"])
    return spark.read.schema(accepted.schema).parquet(path).select(*RECEIPT_LINE_COLUMNS)


def purge_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated rows above key 1000 removed; counts and orphans per table,
    with the kept rows written as a new snapshot."""
    names = list(maintenance.PURGE_KEYS)
    summary, kept = maintenance.purge_above_threshold(_all_tables(spark, data_dir, names), 1000)
    snapshot.write_snapshot(spark, kept, new_work_dir(spark, "purged"))
    return summary


def cascade_delete_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales contracts ending before they start, deleted with their plan items
    unless payments or shipments still reference them."""
    dc = load(spark, data_dir, "delivery_contract")
    decisions, after = maintenance.cascade_delete_contracts(
        dc, load(spark, data_dir, "delivery_plan_item"), load(spark, data_dir, "incoming_payment"),
        load(spark, data_dir, "transfer_document_item"), maintenance.contracts_ending_before_start(dc))
    snapshot.write_snapshot(spark, after, new_work_dir(spark, "cascade-delete"))
    return decisions


def write_shipments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment lines written one folder per month, sorted by date; returns
    the layout read back: rows, first and last day per month."""
    path = new_work_dir(spark, "shipments-by-month") + "/transfer_document_item"
    snapshot.write_by_month(load(spark, data_dir, "transfer_document_item"), "transfer_date", path,
                            ["document_id"])
    back = spark.read.parquet(path)
    return back.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("transfer_date").alias("first_day"), F.max("transfer_date").alias("last_day"))


# End-to-end runs ----------------------------------------------------------------------------

def bulk_load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full load into a new published snapshot; rows written per table."""
    return load_plan.bulk_load_snapshot(spark, _all_tables(spark, data_dir),
                                        new_work_dir(spark, "snapshot"), AS_OF)


def merge_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot of the documents before June brought up to date with the later ones; changes per table."""
    known, arrived = merge.split_by_date(_all_tables(spark, data_dir), "2026-06-01")
    return merge.merge_documents(spark, known, arrived, new_work_dir(spark, "snapshot"), new_work_dir(spark, "merged-snapshot"), AS_OF)


def load_normalised_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows as dictionaries, addresses, document headers, lines and links; rows written per table."""
    return normalised.load_normalised(spark, _all_tables(spark, data_dir), new_work_dir(spark, "normalised"), AS_OF)


def purchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase side end to end; writes every output and returns the
    per-contract paid and completion status."""
    out = cycles.purchase_cycle(load(spark, data_dir, "beer"), load(spark, data_dir, "purchase_contract"),
                                load(spark, data_dir, "outgoing_payment"),
                                load(spark, data_dir, "invoice_item"),
                                load(spark, data_dir, "warehouse_stock"))
    snapshot.write_snapshot(spark, out, new_work_dir(spark, "purchase-cycle"))
    return out["contracts"]


def sales_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales side end to end; writes every output and returns the
    per-contract plan, payment and completion status."""
    out = cycles.sales_cycle(load(spark, data_dir, "delivery_contract"),
                             load(spark, data_dir, "delivery_plan_item"),
                             load(spark, data_dir, "incoming_payment"),
                             load(spark, data_dir, "transfer_document_item"),
                             load(spark, data_dir, "warehouse_stock"))
    snapshot.write_snapshot(spark, out, new_work_dir(spark, "sales-cycle"))
    return out["contracts"]


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five management reports written for the report date; rows per report."""
    names = ("beer", "brewery", "venue", "warehouse_stock", "purchase_contract", "outgoing_payment",
             "invoice_item", "delivery_contract", "transfer_document_item")
    return reporting.report_run(spark, _all_tables(spark, data_dir, names),
                                new_work_dir(spark, "reports"), SINCE, AS_OF)


# Streams -----------------------------------------------------------------------------------
# Given the ``work_dir`` of an earlier call, a stream resumes where that call stopped.

def _feed(data_dir: str, name: str) -> str:
    """A file-stream pattern that matches one table of a data folder, be it a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def daily_shipments_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Shipped units and revenue per day and product, kept current from a shipment stream."""
    return streams.run_daily_shipments(spark, _feed(data_dir, "transfer_document_item"),
                                       work_dir or new_work_dir(spark, "daily-shipments-stream"))


def admit_receipt_lines_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Receipt-line admission decisions from a stream of receipt lines."""
    return streams.run_admit_receipt_lines(spark, _feed(data_dir, "invoice_item"),
                                           load(spark, data_dir, "purchase_contract"),
                                           work_dir or new_work_dir(spark, "admit-stream"))


def settle_payments_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Payment settlement decisions from a stream of supplier payments."""
    return streams.run_settle_payments(spark, _feed(data_dir, "outgoing_payment"),
                                       load(spark, data_dir, "purchase_contract"),
                                       work_dir or new_work_dir(spark, "settle-stream"))


def stock_ledger_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closing stock kept current from streams of receipts and shipments."""
    return streams.run_stock_ledger(spark, _feed(data_dir, "invoice_item"),
                                    _feed(data_dir, "transfer_document_item"),
                                    work_dir or new_work_dir(spark, "ledger-stream"))


def sales_gaps_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-venue revenue, units and gap flag kept current from a shipment stream."""
    return streams.run_sales_gaps(spark, _feed(data_dir, "transfer_document_item"),
                                  load(spark, data_dir, "venue"), load(spark, data_dir, "delivery_contract"),
                                  work_dir or new_work_dir(spark, "sales-gaps-stream"), SINCE, 90)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per product for June 2026, learned from earlier shipments and the delivery plan."""
    return forecast.demand_forecast(load(spark, data_dir, "transfer_document_item"), load(spark, data_dir, "beer"),
                                    load(spark, data_dir, "delivery_plan_item"), load(spark, data_dir, "delivery_contract"), "2026-06-01", 30)


def allocate_receipts_to_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased goods routed to the nearest warehouses with room."""
    checkpoint_root(spark)
    return routing.allocate_receipts_to_warehouses(
        load(spark, data_dir, "purchase_contract"), load(spark, data_dir, "brewery"),
        load(spark, data_dir, "warehouse"), load(spark, data_dir, "warehouse_stock"))


def conform_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables written in their declared schema; rows per column that were filled, rounded or flagged."""
    raw = {n: spark.read.parquet(table_path(data_dir, n)) for n in TABLES if n != "warehouse_stock"}
    return conform.conform_report(publish(spark, "conformed", {n: conform.conform(df, n, AS_OF) for n, df in raw.items()}))


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brewery: contracts, received contracts and days to first receipt."""
    return reports.supplier_lead_times(load(spark, data_dir, "purchase_contract"),
                                       load(spark, data_dir, "invoice_item"))


def warehouse_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse: stock against capacity and free room."""
    return reports.warehouse_utilisation(load(spark, data_dir, "warehouse"),
                                         load(spark, data_dir, "warehouse_stock"))


def venue_payment_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: prepaid, late-paid and unpaid contracts and the average delay."""
    return reports.venue_payment_discipline(load(spark, data_dir, "delivery_contract"),
                                            load(spark, data_dir, "incoming_payment"))


def supplier_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt line: price paid against the agreed and the previous price."""
    return reports.supplier_price_drift(load(spark, data_dir, "invoice_item"),
                                        load(spark, data_dir, "purchase_contract"))


def warehouse_utilisation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and month: closing and peak stock from the ledger against capacity."""
    return stock.warehouse_utilisation_by_month(load(spark, data_dir, "warehouse"), load(spark, data_dir, "invoice_item"),
                                                load(spark, data_dir, "transfer_document_item"))


def exchange_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase contract and month: roubles gained or lost on payments at another rate than agreed."""
    return reports.exchange_differences(load(spark, data_dir, "purchase_contract"), load(spark, data_dir, "outgoing_payment"))


def trace_shipped_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped goods traced back to the receipts they came from, with their cost."""
    return stock.trace_shipped_goods(load(spark, data_dir, "invoice_item"), load(spark, data_dir, "transfer_document_item"))


def financial_position_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, stock at cost, debts and advances at each month's end."""
    return statements.financial_position_by_month(*(load(spark, data_dir, name) for name in (
        "purchase_contract", "outgoing_payment", "invoice_item", "incoming_payment", "transfer_document_item")))
