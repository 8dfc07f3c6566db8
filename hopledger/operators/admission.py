"""Order-dependent admission rules: receipt lines against ordered
quantities, supplier payments against contract totals, whole goods receipts
against their contracts, and delivery plans for sales contracts.

Requests arrive as tables; each job returns one decision per request, with a
reason for rejections, instead of failing on the first bad row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hopledger.functions.money import cents, qty
from hopledger.functions.ordering import running_sum
from hopledger.operators.capacity import accept_within_cap
from hopledger.operators.facts import first_purchase_items, instalments, receipt_lines, supplier_payments
from hopledger.operators.maintenance import update_by_key

PAIR = ["contract_id", "beer_id"]

# Decision of one receipt line inside a fold.
_FOLD_OUT = "array<struct<seq:bigint,accepted:boolean,reason:string,accepted_total:decimal(38,3)>>"

# Joint fold for the rare lines whose (receipt, product) appears under more
# than one contract: all such lines of one product are folded together, with
# a running total per contract and one set of accepted receipts.
_JOINT_SQL = f"""
aggregate(
  array_sort(lines),
  named_struct('tots', CAST(array() AS ARRAY<STRUCT<contract_id: BIGINT, q: DECIMAL(38,3)>>),
               'inv', CAST(array() AS ARRAY<BIGINT>), 'out', CAST(array() AS {_FOLD_OUT})),
  (acc, x) -> aggregate(
    array(CAST(aggregate(filter(acc.tots, t -> t.contract_id = x.contract_id), CAST(0 AS DECIMAL(38,3)),
                         (a, t) -> CAST(a + t.q AS DECIMAL(38,3))) AS DECIMAL(38,3))),
    acc,
    (s, so_far) -> CASE
      WHEN CAST(so_far + x.quantity AS DECIMAL(38,3)) > x.ordered THEN named_struct(
        'tots', s.tots, 'inv', s.inv,
        'out', concat(s.out, array(named_struct('seq', x.seq, 'accepted', false,
                'reason', CAST('over_quantity' AS STRING), 'accepted_total', so_far))))
      WHEN array_contains(s.inv, x.invoice_id) THEN named_struct(
        'tots', s.tots, 'inv', s.inv,
        'out', concat(s.out, array(named_struct('seq', x.seq, 'accepted', false,
                'reason', CAST('duplicate_line' AS STRING), 'accepted_total', so_far))))
      ELSE named_struct(
        'tots', concat(s.tots, array(named_struct('contract_id', x.contract_id, 'q', CAST(x.quantity AS DECIMAL(38,3))))),
        'inv', concat(s.inv, array(x.invoice_id)),
        'out', concat(s.out, array(named_struct('seq', x.seq, 'accepted', true, 'reason', CAST(NULL AS STRING),
                'accepted_total', CAST(so_far + x.quantity AS DECIMAL(38,3))))))
    END),
  acc -> acc.out)
"""


def admit_receipt_lines(ii: DataFrame, pc: DataFrame) -> DataFrame:
    """Receipt lines admitted one at a time in arrival (seq) order.

    A line is rejected as ``not_on_contract`` when its contract has no element
    for the product (or no ordered quantity), as ``over_quantity`` when the
    quantity already accepted for that contract and product plus this line
    exceeds the ordered quantity, and as ``duplicate_line`` when a line of the
    same receipt and product was already accepted. Rejected lines use none of
    the allowance, so this is a fold, not a running sum.

    Lines of a receipt and product that appear under several contracts tie
    those contracts together; such lines are folded jointly per product, with
    a total per contract.

    Scale: only groups that overflow, or repeat a receipt, are read in order,
    and large ones are first shortened by rounds of running sums.
    """
    lines = receipt_lines(ii).select("seq", "invoice_id", "contract_id", "beer_id", "quantity")
    ordered = first_purchase_items(pc).select(*PAIR, "ordered")
    t = lines.join(ordered, PAIR, "left")
    known = t.where(F.col("ordered").isNotNull())
    unknown = t.where(F.col("ordered").isNull()).select(
        "seq", "invoice_id", "contract_id", "beer_id", "quantity",
        F.lit(False).alias("accepted"), F.lit("not_on_contract").alias("reason"),
        F.lit(0).cast("decimal(38,3)").alias("accepted_total"),
    )
    # A (receipt, product) seen under several contracts ties those contracts'
    # groups together; tied groups are folded jointly per product.
    w_key = Window.partitionBy("invoice_id", "beer_id")
    known = known.withColumn(
        "_shared", F.min("contract_id").over(w_key) != F.max("contract_id").over(w_key))
    tied = known.where("_shared").select(*PAIR).distinct()
    known = known.drop("_shared")
    joint_lines, single = known.join(tied, PAIR, "left_semi"), known.join(tied, PAIR, "left_anti")
    joint = joint_lines.groupBy("beer_id").agg(F.collect_list(F.struct(
        "seq", "invoice_id", "contract_id", F.col("quantity").cast("decimal(38,3)").alias("quantity"),
        F.col("ordered").cast("decimal(38,3)").alias("ordered"))).alias("lines"))
    joint_decided = joint.select(F.explode(F.expr(_JOINT_SQL)).alias("d")).select(
        F.col("d.seq").alias("seq"), F.col("d.accepted").alias("accepted"),
        F.col("d.reason").alias("reason"), F.col("d.accepted_total").alias("accepted_total"))
    joint_rows = joint_lines.select("seq", "invoice_id", "contract_id", "beer_id", "quantity") \
        .join(joint_decided, "seq", "inner")

    decided = accept_within_cap(single.withColumn("cap", F.col("ordered")).withColumn("stretch", F.expr("seq div 4096")),
                                PAIR, ["stretch"], ["seq"], "invoice_id")
    decided = decided.withColumn("taken", F.when(F.col("accepted"), F.col("quantity")).otherwise(0))
    decided = running_sum(decided, PAIR, "seq", "taken", "total")
    reason = F.when(F.col("total") + F.col("quantity") > F.col("ordered"), "over_quantity").otherwise("duplicate_line")
    single_rows = decided.select("seq", "invoice_id", "contract_id", "beer_id", "quantity", "accepted",
                                 F.when(~F.col("accepted"), reason).alias("reason"), qty("total").alias("accepted_total"))
    return unknown.unionByName(single_rows).unionByName(joint_rows)


def accepted_receipt_lines(ii: DataFrame, pc: DataFrame) -> DataFrame:
    """The full receipt-line rows that the admission rule accepts."""
    decisions = admit_receipt_lines(ii, pc).where(F.col("accepted")).select("seq")
    return receipt_lines(ii).join(decisions, "seq", "left_semi")


def contract_receipt_balance(pc: DataFrame, ii: DataFrame) -> DataFrame:
    """Per purchase-contract product: ordered, admitted so far, and still to come."""
    accepted = admit_receipt_lines(ii, pc).where(F.col("accepted")).groupBy(*PAIR).agg(
        F.sum("quantity").alias("received")
    )
    t = first_purchase_items(pc).join(accepted, PAIR, "left")
    received = F.coalesce(F.col("received"), F.lit(0))
    remaining = F.col("ordered") - received
    return t.select(
        *PAIR, F.col("ordered").cast("decimal(12,3)").alias("ordered"),
        qty(received).alias("received"), qty(remaining).alias("remaining"),
        (remaining == 0).alias("fully_received"),
    )


def settle_payments(op: DataFrame, pc: DataFrame) -> DataFrame:
    """Supplier payments admitted per contract in seq order.

    A payment is rejected as ``already_paid`` once the accepted payments of
    its contract reach the contract total; the payment that reaches or
    overshoots the total is still accepted. Before the total is reached every
    payment is accepted, so the accepted sum equals the plain running sum up
    to and including the first row whose running sum reaches the total, and
    is frozen after it. A contract whose total is 0 or less takes no payment. The running sum is computed in seq buckets, and the
    first row reaching the total is found with one aggregate per contract, so
    no contract, however busy, is handled by a single task.
    """
    pays = supplier_payments(op).select("seq", "id", "payment_plan_item_id", "amount_usd")
    inst = instalments(pc).select(
        F.col("instalment_id").alias("payment_plan_item_id"), "contract_id",
    ).join(pc.select(F.col("id").alias("contract_id"), "total_amount_usd"), "contract_id")
    t = pays.join(inst, "payment_plan_item_id", "left")
    known = running_sum(t.where(F.col("contract_id").isNotNull()), ["contract_id"], "seq",
                        "amount_usd", "run")
    known = known.withColumn("reached", F.col("run") >= F.col("total_amount_usd"))
    first = known.where(F.col("reached")).groupBy("contract_id").agg(
        F.min_by(F.struct("seq", "run"), "seq").alias("f"))
    nothing_due = F.coalesce(F.col("total_amount_usd") <= 0, F.lit(False))
    known = known.join(first, "contract_id", "left").withColumn(
        "closed", nothing_due | F.coalesce(F.col("seq") > F.col("f.seq"), F.lit(False))
    ).withColumn("frozen", F.when(nothing_due, F.lit(0)).otherwise(F.col("f.run")))
    paid_after = F.when(F.col("closed"), F.col("frozen")).otherwise(F.col("run")).cast("decimal(38,2)")
    known_out = known.select(
        "seq", "id", "contract_id", "amount_usd",
        (~F.col("closed")).alias("accepted"),
        F.when(F.col("closed"), F.lit("already_paid")).alias("reason"),
        paid_after.alias("paid_after"),
        (paid_after >= F.col("total_amount_usd")).alias("contract_paid"),
    )
    unknown_out = t.where(F.col("contract_id").isNull()).select(
        "seq", "id", F.lit(None).cast("bigint").alias("contract_id"), "amount_usd",
        F.lit(False).alias("accepted"), F.lit("unknown_instalment").alias("reason"),
        F.lit(None).cast("decimal(38,2)").alias("paid_after"),
        F.lit(None).cast("boolean").alias("contract_paid"),
    )
    return known_out.unionByName(unknown_out)


def update_paid_flags(pc: DataFrame, decisions: DataFrame) -> DataFrame:
    """Purchase contracts with ``is_paid`` overwritten from the settlement of
    their last decided payment, every other column kept; adds ``changed``."""
    last = decisions.where(F.col("contract_id").isNotNull()).groupBy("contract_id").agg(
        F.max_by("contract_paid", "seq").alias("is_paid")
    ).withColumnRenamed("contract_id", "id")
    return update_by_key(pc, last, ["id"], ["is_paid"])


# Goods receipts ------------------------------------------------------------

# Decides the receipts of one contract in order. State is the list of
# accepted (product, quantity) entries; a product's accepted total is the sum
# of its entries. Within a receipt, items are checked in seq order and the
# receipt's own earlier items count towards the cap.
_QTY = "DECIMAL(38,3)"
_ENTRY = f"ARRAY<STRUCT<beer_id: BIGINT, q: {_QTY}>>"


def _sum_of(entries: str, beer: str) -> str:
    return (f"aggregate(filter({entries}, e -> e.beer_id = {beer}), CAST(0 AS {_QTY}), "
            f"(a, e) -> CAST(a + e.q AS {_QTY}))")


_ITEM_STEP = f"""
(acc, it) -> CASE
  WHEN acc.reason IS NOT NULL THEN acc
  WHEN it.static_reason IN ('not_on_contract', 'price_mismatch')
    THEN named_struct('reason', it.static_reason, 'own', acc.own)
  WHEN it.ordered IS NOT NULL AND
       CAST({_sum_of('state.accepted', 'it.beer_id')} + {_sum_of('acc.own', 'it.beer_id')} + it.quantity AS {_QTY})
       > it.ordered
    THEN named_struct('reason', CAST('over_quantity' AS STRING), 'own', acc.own)
  WHEN it.static_reason = 'invalid_line'
    THEN named_struct('reason', CAST('invalid_line' AS STRING), 'own', acc.own)
  ELSE named_struct('reason', CAST(NULL AS STRING),
                    'own', concat(acc.own, array(named_struct('beer_id', it.beer_id, 'q', CAST(it.quantity AS {_QTY})))))
END
"""

def _receipt_fold_sql() -> str:
    """The per-contract fold over its receipts, as one SQL expression."""
    decided = (f"aggregate(array_sort(r.items), named_struct('reason', CAST(r.head_reason AS STRING), "
               f"'own', CAST(array() AS {_ENTRY})), {_ITEM_STEP})")
    apply = ("(s, d) -> named_struct("
             "'accepted', CASE WHEN d.reason IS NULL THEN concat(s.accepted, d.own) ELSE s.accepted END, "
             "'out', concat(s.out, array(named_struct('invoice_id', r.invoice_id, 'reason', d.reason))))")
    return f"""
aggregate(
  array_sort(requests),
  named_struct('accepted', CAST(array() AS {_ENTRY}),
               'out', CAST(array() AS ARRAY<STRUCT<invoice_id: BIGINT, reason: STRING>>)),
  (state, r) -> aggregate(array({decided}), state, {apply}),
  state -> state.out)
"""


def post_receipts(ii: DataFrame, pc: DataFrame, warehouse: DataFrame):
    """Validate goods receipts against their purchase contracts and price them.

    Requests are the receipts in ``invoice_item``: header from the first line,
    items in seq order, processed per contract in order of their first line.
    The first failing check rejects the whole receipt. Returns
    ``(decisions, posted_lines)``: one decision per receipt with totals when
    accepted, and the accepted lines with their rouble unit price.

    Contracts where every product's positive quantities over all requests fit
    the ordered quantity can never hit the cap, so their receipts are decided
    with column expressions; only the rest are folded, one small group per
    contract, with a nested higher-order ``aggregate`` inside the JVM.
    """
    lines = receipt_lines(ii)
    head = lines.groupBy("invoice_id").agg(
        F.min("seq").alias("req_seq"),
        F.min_by(F.struct("contract_id", "warehouse_id"), "seq").alias("h"),
    ).select("invoice_id", "req_seq", F.col("h.contract_id").alias("head_contract"),
             F.col("h.warehouse_id").alias("head_warehouse"))
    contracts = pc.select(F.col("id").alias("head_contract"), F.col("exchange_rate"))
    whs = warehouse.select(F.col("id").alias("head_warehouse"), F.lit(True).alias("wh_ok"))
    head = head.join(contracts, "head_contract", "left").join(whs, "head_warehouse", "left")
    head = head.withColumn(
        "head_reason",
        F.when(F.col("exchange_rate").isNull(), F.lit("unknown_contract"))
        .when(F.col("wh_ok").isNull(), F.lit("unknown_warehouse")),
    )
    first = first_purchase_items(pc).select(
        F.col("contract_id").alias("head_contract"), "beer_id", "ordered",
        F.col("price_usd").alias("c_price"), F.lit(True).alias("on_contract"),
    )
    w_rep = Window.partitionBy("invoice_id", "beer_id").orderBy("seq")
    items = (
        lines.select("invoice_id", "seq", "beer_id", "quantity", "price_usd")
        .join(head.select("invoice_id", "req_seq", "head_contract", "head_reason", "exchange_rate"),
              "invoice_id")
        .join(first, ["head_contract", "beer_id"], "left")
        .withColumn("rep", F.row_number().over(w_rep))
    )
    static = (
        F.when(F.col("on_contract").isNull(), F.lit("not_on_contract"))
        .when(F.col("price_usd") != F.col("c_price"), F.lit("price_mismatch"))
        .when(F.col("ordered").isNull(), F.lit("not_on_contract"))
        .when(F.col("price_usd").isNull() | (F.col("quantity") <= 0) | (F.col("rep") > 1),
              F.lit("invalid_line"))
    )
    items = items.withColumn("static_reason", static)

    pos = F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(F.lit(0))
    caps = items.where(F.col("on_contract").isNotNull()).groupBy("head_contract", "beer_id").agg(
        F.sum(pos).alias("pos"), F.first("ordered").alias("ordered"))
    risky = caps.where(F.col("pos") > F.col("ordered")).select("head_contract").distinct() \
        .withColumn("risky", F.lit(True))
    items = items.join(risky, "head_contract", "left")

    easy = items.where(F.col("risky").isNull()).groupBy("invoice_id").agg(
        F.first("head_reason").alias("head_reason"),
        F.min_by("static_reason", F.when(F.col("static_reason").isNotNull(), F.col("seq"))).alias("item_reason"),
    ).select("invoice_id", F.coalesce("head_reason", "item_reason").alias("reason"))
    risky_items = items.where(F.col("risky").isNotNull())
    requests = risky_items.groupBy("head_contract", "invoice_id").agg(
        F.min("req_seq").alias("req_seq"),
        F.first("head_reason").alias("head_reason"),
        F.collect_list(F.struct(
            "seq", "beer_id", F.col("quantity").cast("decimal(38,3)").alias("quantity"),
            F.col("ordered").cast("decimal(38,3)").alias("ordered"), "static_reason")).alias("items"),
    )
    folded = requests.groupBy("head_contract").agg(
        F.collect_list(F.struct("req_seq", "invoice_id", "head_reason", "items")).alias("requests"))
    hard = folded.select(F.explode(F.expr(_receipt_fold_sql())).alias("d")).select(
        F.col("d.invoice_id").alias("invoice_id"), F.col("d.reason").alias("reason"))
    outcome = easy.unionByName(hard)

    unit_rub = F.round(F.col("price_usd") * F.col("exchange_rate"), 2)
    priced = lines.join(head.select("invoice_id", "exchange_rate"), "invoice_id") \
        .join(outcome.where(F.col("reason").isNull()).select("invoice_id"), "invoice_id", "left_semi") \
        .withColumn("unit_rub", unit_rub.cast("decimal(14,2)"))
    totals = priced.groupBy("invoice_id").agg(
        F.sum(F.col("quantity") * F.col("price_usd")).alias("usd"),
        F.sum(F.col("quantity") * F.col("unit_rub")).alias("rub"),
    )
    decisions = head.select("invoice_id", "head_contract", "req_seq").join(outcome, "invoice_id") \
        .join(totals, "invoice_id", "left").select(
            "invoice_id", F.col("head_contract").alias("contract_id"), F.col("req_seq").alias("seq"),
            F.col("reason").isNull().alias("accepted"), "reason",
            cents("usd", 14).alias("total_usd"), cents("rub", 16).alias("total_rub"),
        )
    return decisions, priced


# Delivery plans ----------------------------------------------------------------

def plan_requests(dc: DataFrame, interval_days: int = 14) -> DataFrame:
    """The standard request per sales contract: 1 + (id mod 4) deliveries,
    ``interval_days`` apart."""
    return dc.select(
        F.col("id").alias("contract_id"),
        (F.lit(1) + F.pmod(F.col("id"), F.lit(4))).cast("int").alias("n"),
        F.lit(interval_days).cast("int").alias("interval_days"),
    )


def plan_deliveries(requests: DataFrame, dc: DataFrame, dpi: DataFrame):
    """Split each line of the requested contracts into ``n`` dated deliveries.

    Items 1..n-1 get ``trunc(quantity / n)``, the last one the remainder; item
    i is dated ``start_date + i * interval_days``. A request is rejected as a
    whole, by the first of: ``bad_n``, ``plan_exists``, ``invalid_line``,
    ``line_too_small``. Returns ``(decisions, plan_items)``.
    """
    existing = dpi.select("contract_id").distinct().withColumn("has_plan", F.lit(True))
    t = requests.join(dc.select(F.col("id").alias("contract_id"), "start_date", "items"),
                      "contract_id", "left").join(existing, "contract_id", "left")
    items = F.coalesce(F.col("items"), F.array())
    invalid = F.exists(items, lambda x: x["quantity"].isNull() | (x["quantity"] <= 0))
    too_small = (F.col("n") > 1) & F.exists(
        items, lambda x: F.floor(x["quantity"] / F.col("n")) <= 0)
    reason = (
        F.when(F.col("n") <= 0, F.lit("bad_n"))
        .when(F.col("has_plan").isNotNull(), F.lit("plan_exists"))
        .when(invalid, F.lit("invalid_line"))
        .when(too_small, F.lit("line_too_small"))
    )
    decided = t.withColumn("reason", reason)
    decisions = decided.select("contract_id", "n", "interval_days",
                               F.col("reason").isNull().alias("accepted"), "reason")
    ok = decided.where(F.col("reason").isNull())
    lines = ok.select("contract_id", "n", "interval_days", "start_date",
                      F.posexplode("items").alias("pos", "item"))
    plan = lines.select(
        "contract_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("item_no"),
        F.col("item.beer_id").alias("beer_id"), F.col("item.quantity").alias("q"),
        "n", "interval_days", "start_date",
    )
    base = F.floor(F.col("q") / F.col("n")).cast(DecimalType(12, 3))
    quantity = F.when(F.col("item_no") < F.col("n"), base).otherwise(
        F.col("q") - base * (F.col("n") - 1))
    items_out = plan.select(
        "contract_id", "line_no", F.col("item_no").cast("int").alias("item_no"), "beer_id",
        quantity.cast(DecimalType(12, 3)).alias("quantity"),
        F.date_add("start_date", F.col("item_no") * F.col("interval_days")).alias("planned_date"),
    )
    return decisions, items_out
