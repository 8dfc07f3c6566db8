"""Loader housekeeping: row counts, repeated feed rows, late arrivals, name
resolution and id assignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.ordering import dense_sequence, running_max_before
from hopledger.operators.facts import receipt_lines, supplier_payments


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows per table (lists compared element by element,
    NULL equal to NULL)."""
    frames = []
    for name, df in tables.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("rows").alias("m"), "n"))
        frames.append(df.distinct().agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("distinct_rows").alias("m"), "n"))
    stacked = reduce(lambda a, b: a.unionByName(b), frames)
    return stacked.groupBy("table_name").agg(
        F.sum(F.when(F.col("m") == "rows", F.col("n"))).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("m") == "distinct_rows", F.col("n"))).cast("bigint").alias("distinct_rows"),
    )


def feed_repeats(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per feed table: groups, extra rows and largest group."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        frames.append(groups.agg(
            F.sum("c").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("c") > 1, True)).alias("repeated_groups"),
            F.max("c").alias("max_copies"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            F.col("repeated_groups").cast("bigint").alias("repeated_groups"),
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_rows"),
            F.coalesce("max_copies", F.lit(1)).cast("bigint").alias("max_copies"),
        ))
    return reduce(lambda a, b: a.unionByName(b), frames)


def late_rows(feed: str, rows: DataFrame, date_col: str, lag_days: int = 14) -> DataFrame:
    """Rows whose date is more than ``lag_days`` before the latest date among
    rows that arrived earlier (smaller seq)."""
    t = running_max_before(rows.select("seq", F.col(date_col).alias("business_date")),
                           "seq", "business_date", "seen_date")
    gap = F.datediff("seen_date", "business_date")
    return t.where(gap > lag_days).select(
        F.lit(feed).alias("feed"), "seq", "business_date", "seen_date",
        gap.cast("int").alias("days_late"),
    )


def late_arrivals(op: DataFrame, ii: DataFrame, lag_days: int = 14) -> DataFrame:
    """Late rows of the supplier-payment and receipt-line feeds."""
    return late_rows("outgoing_payment", supplier_payments(op), "payment_date", lag_days).unionByName(
        late_rows("invoice_item", receipt_lines(ii), "invoice_date", lag_days))


def resolve_names(names: DataFrame, dim: DataFrame, name_col: str = "name",
                  id_col: str = "id") -> DataFrame:
    """Swap incoming names for ids by exact match: ``ok`` with the id for one
    match, ``missing`` for none, ``ambiguous`` (id NULL) for several."""
    counts = dim.groupBy(F.col(name_col).alias("name")).agg(
        F.count(F.lit(1)).alias("matches"), F.min(id_col).alias("only_id"))
    t = names.select("name").distinct().join(counts, "name", "left")
    m = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return t.select(
        "name", m.alias("matches"),
        F.when(m == 1, F.col("only_id")).cast("bigint").alias("brewery_id"),
        F.when(m == 1, F.lit("ok")).when(m == 0, F.lit("missing")).otherwise(F.lit("ambiguous"))
        .alias("status"),
    )


def resolve_brewery_names(brewery: DataFrame) -> DataFrame:
    """Names as they arrive on documents (stored and trimmed) resolved to brewery ids."""
    names = brewery.select("name").unionByName(brewery.select(F.trim("name").alias("name")))
    return resolve_names(names, brewery)


def assign_payment_ids(new_payments: DataFrame, ip: DataFrame) -> DataFrame:
    """Ids above the current maximum for new incoming payments, in contract
    order, passed on to one bridge row per covered plan item (a payment
    covering none gives one row with NULL plan item)."""
    top = ip.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    numbered = dense_sequence(new_payments, "contract_id", F.lit(0), "k")
    t = numbered.withColumn("_one", F.lit(1)).join(
        F.broadcast(top.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return t.select(
        "contract_id", (F.col("m") + F.col("k")).cast("bigint").alias("payment_id"),
        F.explode_outer("plan_item_ids").alias("plan_item_id"),
    )


# Purge and cascading delete ----------------------------------------------------------

# Tables whose generated rows the purge removes, with the column holding their key.
PURGE_KEYS = {
    "venue": "id",
    "purchase_contract": "id",
    "outgoing_payment": "id",
    "invoice_item": "invoice_id",
    "delivery_contract": "id",
    "delivery_plan_item": "id",
    "incoming_payment": "id",
    "transfer_document_item": "document_id",
}


def _deleted_keys(tables: dict[str, DataFrame], threshold: int) -> dict[str, DataFrame]:
    """Key values removed from each parent that other tables reference."""
    out = {}
    for parent in ("venue", "purchase_contract", "delivery_contract", "delivery_plan_item"):
        if parent in tables:
            out[parent] = tables[parent].where(F.col("id") > threshold).select(
                F.col("id").alias("k")).distinct()
    if "purchase_contract" in tables:
        out["payment_plan.id"] = tables["purchase_contract"].where(F.col("id") > threshold).select(
            F.explode("payment_plan.id").alias("k")).where(F.col("k").isNotNull()).distinct()
    return out


# (child, referring column, deleted-key set) for references into purged tables.
_PURGE_REFS = (
    ("delivery_contract", "venue_id", "venue"),
    ("outgoing_payment", "payment_plan_item_id", "payment_plan.id"),
    ("invoice_item", "contract_id", "purchase_contract"),
    ("delivery_plan_item", "contract_id", "delivery_contract"),
    ("incoming_payment", "contract_id", "delivery_contract"),
    ("transfer_document_item", "contract_id", "delivery_contract"),
    ("transfer_document_item", "plan_item_id", "delivery_plan_item"),
    ("incoming_payment", "plan_item_ids", "delivery_plan_item"),
)


def purge_above_threshold(tables: dict[str, DataFrame], threshold: int = 1000):
    """Remove rows whose key exceeds ``threshold`` from the generated tables.

    Returns ``(summary, kept_tables)``; the summary counts deleted and kept
    rows (repeats as stored) and kept rows still pointing at a deleted row.
    """
    gone = _deleted_keys(tables, threshold)
    kept, frames = {}, []
    for name, key in PURGE_KEYS.items():
        if name not in tables:
            continue
        df = tables[name]
        keep = df.where(~(F.col(key) > threshold) | F.col(key).isNull())
        kept[name] = keep
        flagged = keep
        flags = []
        for i, (child, col, target) in enumerate(_PURGE_REFS):
            if child != name or target not in gone:
                continue
            flag = f"_o{i}"
            keys = gone[target].withColumn(flag, F.lit(True))
            if col == "plan_item_ids":
                hit = keep.select("id", F.explode(col).alias("k")).join(keys, "k").select("id", flag) \
                    .distinct()
                flagged = flagged.join(hit, "id", "left")
            else:
                flagged = flagged.join(keys.withColumnRenamed("k", col), col, "left")
            flags.append(F.coalesce(F.col(flag), F.lit(False)))
        orphan = F.lit(False)
        for f in flags:
            orphan = orphan | f
        frames.append(df.agg(
            F.count(F.when(F.col(key) > threshold, True)).alias("deleted")
        ).select(F.lit(name).alias("table_name"), "deleted"))
        frames[-1] = frames[-1].join(
            flagged.agg(F.count(F.lit(1)).alias("kept"),
                        F.count(F.when(orphan, True)).alias("orphans"))
            .withColumn("table_name", F.lit(name)), "table_name")
    summary = reduce(lambda a, b: a.unionByName(b), frames).select(
        "table_name", F.col("deleted").cast("bigint"), F.col("kept").cast("bigint"),
        F.col("orphans").cast("bigint"))
    return summary, kept


def cascade_delete_contracts(dc: DataFrame, dpi: DataFrame, ip: DataFrame, tdi: DataFrame,
                             requests: DataFrame):
    """Delete the requested sales contracts with their plan items, unless a
    payment or a shipment still references them.

    Returns ``(decisions, tables_after)`` where ``tables_after`` holds
    delivery_contract and delivery_plan_item without the deleted rows.
    """
    pay = ip.select(F.col("contract_id")).distinct().withColumn("by_pay", F.lit(True))
    ship = tdi.select(F.col("contract_id")).distinct().withColumn("by_ship", F.lit(True))
    items = dpi.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n_items"))
    t = requests.select("contract_id").distinct() \
        .join(pay, "contract_id", "left").join(ship, "contract_id", "left") \
        .join(items, "contract_id", "left")
    blocked = F.when(F.col("by_pay").isNotNull(), F.lit("incoming_payment")) \
        .when(F.col("by_ship").isNotNull(), F.lit("transfer_document_item"))
    decisions = t.select(
        "contract_id", blocked.isNull().alias("deleted"), blocked.alias("blocked_by"),
        F.when(blocked.isNull(), F.coalesce(F.col("n_items"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("plan_items_deleted"),
    )
    doomed = decisions.where(F.col("deleted")).select("contract_id")
    after = {
        "delivery_contract": dc.join(doomed.withColumnRenamed("contract_id", "id"), "id", "left_anti"),
        "delivery_plan_item": dpi.join(doomed, "contract_id", "left_anti"),
    }
    return decisions, after


def contracts_ending_before_start(dc: DataFrame) -> DataFrame:
    """Deletion requests for sales contracts whose end date precedes their start."""
    return dc.where(F.col("end_date") < F.col("start_date")).select(F.col("id").alias("contract_id"))


# Keyed updates -----------------------------------------------------------------------------


def update_by_key(table: DataFrame, changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """``table`` with ``columns`` overwritten from ``changes`` where the key
    matches; unmatched rows and all other columns are kept. ``changes`` must
    hold at most one row per key. Adds ``changed`` (any listed column differs)."""
    renamed = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]) \
        .withColumn("_matched", F.lit(True))
    t = table.join(renamed, key, "left")
    matched = F.col("_matched").isNotNull()
    out = [F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in table.columns]
    changed = F.lit(False)
    for c in columns:
        changed = changed | (matched & ~F.col(f"_new_{c}").eqNullSafe(F.col(c)))
    return t.select(*out, changed.alias("changed"))


def upsert(table: DataFrame, changes: DataFrame, key: list[str], value: str) -> DataFrame:
    """Add ``changes[value]`` to ``table[value]`` per key, inserting keys that
    are new. Changes are summed per key first, so the join sees one row per key."""
    delta = changes.groupBy(*key).agg(F.sum(value).alias("_delta"))
    t = table.select(*key, F.col(value).alias("_old")).join(delta, key, "full_outer")
    return t.select(*key, (F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_delta"), F.lit(0)))
                    .alias(value))
