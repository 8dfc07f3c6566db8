"""Bringing raw rows to the declared schema.

Incoming rows may omit columns, carry more decimal places than declared,
hold numbers too large for their declared precision, or text longer than
its declared length. ``conform`` fills declared defaults for omitted
columns, rounds decimals to the declared scale (ties away from zero), and
flags overflow and over-long text per row instead of failing the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from hopledger.functions.dates import date_lit
from hopledger.sources.schemas import SCHEMAS

# Declared maximum text lengths of the source schema.
TEXT_LENGTHS: dict[str, dict[str, int]] = {
    "brewery": {"name": 300, "country": 100, "city": 200},
    "beer": {"style": 100, "name": 300, "color": 50, "container": 100},
    "warehouse": {"code": 50, "city": 200, "phone": 30, "manager_name": 300},
    "venue": {"name": 300, "city": 200, "street": 300, "phone": 30, "status": 50},
    "incoming_payment": {"account_num": 100},
}

# Defaults the source schema declares for columns a row may omit; "today"
# stands for the as-of date.
DEFAULTS: dict[str, dict[str, object]] = {
    "purchase_contract": {"contract_date": "today", "is_paid": False, "is_completed": False},
    "delivery_contract": {"is_paid": False, "is_completed": False},
    "delivery_plan_item": {"is_completed": False},
    "warehouse_stock": {"quantity": 0},
    "incoming_payment": {"payment_date": "today"},
    "invoice_item": {"invoice_date": "today"},
    "transfer_document_item": {"transfer_date": "today"},
}


def _fitted(value: Column, dtype: DecimalType) -> tuple[Column, Column]:
    """A number as it came, and rounded to its declared type; the latter is NULL when it is too large."""
    wide = value.try_cast(DecimalType(38, max(dtype.scale, 18)))
    return wide, F.round(wide, dtype.scale).try_cast(dtype)


def _element_issues(name: str, dtype: DataType) -> list[Column]:
    """Problems of the numbers inside a list's elements, as ``list.field:problem``."""
    found = []
    for field in dtype.elementType if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType) else ():
        if isinstance(field.dataType, DecimalType):
            def some(test, field=field):
                return F.exists(name, lambda x: F.coalesce(test(x[field.name], *_fitted(x[field.name], field.dataType)), F.lit(False)))
            found.append(F.when(some(lambda value, wide, fitted: value.isNotNull() & fitted.isNull()), F.lit(f"{name}.{field.name}:overflow")))
            found.append(F.when(some(lambda value, wide, fitted: fitted != wide), F.lit(f"{name}.{field.name}:rounded")))
    return found


def conform(df: DataFrame, table: str, as_of="2026-06-30") -> DataFrame:
    """The rows of ``df`` in ``table``'s declared schema plus ``issues``, an
    array of ``column:problem`` texts: ``default`` and ``missing`` for omitted
    columns with and without a declared default, ``rounded``, ``overflow``,
    ``wrong_type`` for values that cannot be converted, and ``too_long``."""
    issues = []
    cols = []
    present = set(df.columns)
    for field in SCHEMAS[table]:
        name, dtype = field.name, field.dataType
        if name not in present:
            default = DEFAULTS.get(table, {}).get(name)
            value = date_lit(as_of) if default == "today" else F.lit(default)
            cols.append(value.cast(dtype).alias(name))
            issues.append(F.lit(f"{name}:missing" if default is None else f"{name}:default"))
            continue
        c = F.col(name)
        if isinstance(dtype, DecimalType):
            wide, fitted = _fitted(c, dtype)
            issues.append(F.when(c.isNotNull() & fitted.isNull(), F.lit(f"{name}:overflow")))
            issues.append(F.when(fitted.isNotNull() & (fitted != wide), F.lit(f"{name}:rounded")))
            cols.append(fitted.alias(name))
        else:
            cols.append(c.try_cast(dtype).alias(name))
            issues += _element_issues(name, dtype)
            issues.append(F.when(c.isNotNull() & c.try_cast(dtype).isNull(), F.lit(f"{name}:wrong_type")))
        limit = TEXT_LENGTHS.get(table, {}).get(name)
        if limit:
            issues.append(F.when(F.length(c) > limit, F.lit(f"{name}:too_long")))
    flagged = F.filter(F.array(*issues), lambda x: x.isNotNull()) if issues else F.array()
    return df.select(*cols, flagged.alias("issues"))


def conform_report(conformed: dict[str, DataFrame]) -> DataFrame:
    """Per table, column and problem of conformed tables: the number of rows affected."""
    frames = []
    for name, df in conformed.items():
        t = df.select(F.explode("issues").alias("i"))
        frames.append(t.select(
            F.lit(name).alias("table_name"),
            F.split("i", ":")[0].alias("column_name"),
            F.split("i", ":")[1].alias("issue"),
        ))
    return reduce(lambda a, b: a.unionByName(b), frames).groupBy(
        "table_name", "column_name", "issue").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
