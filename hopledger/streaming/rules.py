"""The receipt-line and payment admission rules as keyed streaming state.

Each key (contract and product for receipt lines, contract for payments)
keeps its accepted total in Spark's state store, with no timeout, seeded
from nothing and updated in arrival order. Rows within a micro-batch apply
by ``seq``, so the decisions equal the batch rules however the input is cut.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from hopledger.operators.facts import first_purchase_items, instalments

RECEIPT_DECISION = ("seq long, invoice_id long, contract_id long, beer_id long, quantity decimal(12,3), "
                    "accepted boolean, reason string, accepted_total decimal(38,3)")
RECEIPT_STATE = "total string, invoices string"

PAYMENT_DECISION = ("seq long, id long, contract_id long, amount_usd decimal(12,2), accepted boolean, "
                    "reason string, paid_after decimal(38,2), contract_paid boolean")
PAYMENT_STATE = "paid string"


def _admit_group(key, batches, state):
    """Fold one (contract, product)'s new lines into its accepted total."""
    if state.exists:
        total_s, invoices_s = state.get
        total = Decimal(total_s)
        invoices = set(filter(None, invoices_s.split(",")))
    else:
        total, invoices = Decimal(0), set()
    rows = pd.concat(list(batches)).sort_values("seq")
    out = []
    for r in rows.itertuples(index=False):
        ordered = r.ordered
        if ordered is None or pd.isna(ordered):
            out.append((r.seq, r.invoice_id, r.contract_id, r.beer_id, r.quantity, False,
                        "not_on_contract", Decimal(0)))
            continue
        q = Decimal(r.quantity)
        if total + q > Decimal(ordered):
            out.append((r.seq, r.invoice_id, r.contract_id, r.beer_id, r.quantity, False,
                        "over_quantity", total))
        elif str(r.invoice_id) in invoices:
            out.append((r.seq, r.invoice_id, r.contract_id, r.beer_id, r.quantity, False,
                        "duplicate_line", total))
        else:
            total += q
            invoices.add(str(r.invoice_id))
            out.append((r.seq, r.invoice_id, r.contract_id, r.beer_id, r.quantity, True, None, total))
    state.update((str(total), ",".join(sorted(invoices))))
    yield pd.DataFrame(out, columns=["seq", "invoice_id", "contract_id", "beer_id", "quantity",
                                     "accepted", "reason", "accepted_total"])


def admit_receipt_lines_stream(lines: DataFrame, pc: DataFrame) -> DataFrame:
    """Decisions for a stream of receipt lines against static contracts.

    Exact repeats (rows equal in ``seq``) are dropped once, across restarts,
    by the stream's own de-duplication state.
    """
    ordered = first_purchase_items(pc).select("contract_id", "beer_id", "ordered")
    t = lines.dropDuplicates(["seq"]).join(ordered, ["contract_id", "beer_id"], "left").select(
        "seq", "invoice_id", "contract_id", "beer_id", "quantity", "ordered")
    return t.groupBy("contract_id", "beer_id").applyInPandasWithState(
        _admit_group, RECEIPT_DECISION, RECEIPT_STATE, "append", GroupStateTimeout.NoTimeout)


def _settle_group(key, batches, state):
    """Apply one contract's new payments in seq order."""
    paid = Decimal(state.get[0]) if state.exists else Decimal(0)
    rows = pd.concat(list(batches)).sort_values("seq")
    out = []
    for r in rows.itertuples(index=False):
        total = Decimal(r.total_amount_usd)
        if paid >= total:
            out.append((r.seq, r.id, r.contract_id, r.amount_usd, False, "already_paid", paid, paid >= total))
        else:
            paid += Decimal(r.amount_usd)
            out.append((r.seq, r.id, r.contract_id, r.amount_usd, True, None, paid, paid >= total))
    state.update((str(paid),))
    yield pd.DataFrame(out, columns=["seq", "id", "contract_id", "amount_usd", "accepted", "reason",
                                     "paid_after", "contract_paid"])


def settle_payments_stream(payments: DataFrame, pc: DataFrame) -> DataFrame:
    """Decisions for a stream of supplier payments against static contracts.

    Payments naming an unknown instalment are rejected without touching any
    state; the others are folded per contract.
    """
    inst = instalments(pc).select(F.col("instalment_id").alias("payment_plan_item_id"), "contract_id") \
        .join(pc.select(F.col("id").alias("contract_id"), "total_amount_usd"), "contract_id")
    t = payments.dropDuplicates(["id"]).join(inst, "payment_plan_item_id", "left")
    unknown = t.where(F.col("contract_id").isNull()).select(
        "seq", "id", "contract_id", "amount_usd", F.lit(False).alias("accepted"),
        F.lit("unknown_instalment").alias("reason"), F.lit(None).cast("decimal(38,2)").alias("paid_after"),
        F.lit(None).cast("boolean").alias("contract_paid"))
    known = t.where(F.col("contract_id").isNotNull()).select(
        "seq", "id", "contract_id", "amount_usd", "total_amount_usd") \
        .groupBy("contract_id").applyInPandasWithState(
            _settle_group, PAYMENT_DECISION, PAYMENT_STATE, "append", GroupStateTimeout.NoTimeout)
    return known.unionByName(unknown)
