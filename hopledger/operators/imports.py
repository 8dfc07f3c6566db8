"""Rows that arrive as JSON text, brought to a table's declared schema.

A text that leaves a field out is told from one that says null: omitted fields take the schema's defaults. Nothing is
rounded, cut or dropped to make it fit; a text with such a value is set aside unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from hopledger.functions.dates import date_lit
from hopledger.operators.conform import DEFAULTS
from hopledger.operators.quality import REQUIRED
from hopledger.sources.schemas import SCHEMAS


def _as_written(dtype: DataType) -> DataType:
    """A type that holds a JSON value of the declared type, or one too long or too large for it, without loss."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_as_written(dtype.elementType))
    if isinstance(dtype, StructType):
        return StructType([StructField(field.name, _as_written(field.dataType)) for field in dtype])
    if isinstance(dtype, (DecimalType, IntegerType, LongType)):
        return DecimalType(38, 12)
    return StringType() if isinstance(dtype, DateType) else dtype


def import_rows(texts: DataFrame, table: str, as_of="2026-06-30") -> DataFrame:
    """``texts`` (``id`` and ``text``) with ``accepted``, ``reason`` and ``table``'s other columns, NULL when rejected.

    A text is rejected as ``malformed`` when it isn't one valid JSON object, as ``missing_field`` when it omits a field
    that is neither nullable nor has a default, and as ``bad_value`` when a value doesn't fit its declared type, null for
    a field that can't be null included. Nulls inside lists are kept. ``as_of`` is the default of dates.
    """
    parsed = texts.withColumn("_json", F.try_parse_json("text"))
    columns: dict[str, Column] = {}
    missing, bad = F.lit(False), F.lit(False)
    for field in SCHEMAS[table]:
        name, declared = field.name, field.dataType
        value = F.try_variant_get("_json", f"$.{name}", "variant")
        absent, empty = value.isNull(), F.is_variant_null(value)
        written = F.try_variant_get("_json", f"$.{name}", _as_written(declared).simpleString())
        fitted = written.try_cast(declared)
        default = DEFAULTS.get(table, {}).get(name)
        needed = name in REQUIRED[table]
        fits = written.isNotNull() & fitted.cast(_as_written(declared)).eqNullSafe(written)
        bad |= ~absent & F.when(empty, F.lit(needed)).otherwise(~fits)
        if default is not None:
            fitted = F.when(absent, (date_lit(as_of) if default == "today" else F.lit(default)).cast(declared)).otherwise(fitted)
        elif needed:
            missing |= absent
        if name != "id":
            columns[name] = fitted
    is_object = F.coalesce(F.schema_of_variant("_json").startswith("OBJECT"), F.lit(False))
    reason = F.when(~is_object, "malformed").when(missing, "missing_field").when(bad, "bad_value")
    decided = parsed.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return decided.select("id", accepted.alias("accepted"), "reason", *(F.when(accepted, value).alias(name) for name, value in columns.items()), "text")
