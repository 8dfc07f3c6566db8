"""Typed reads of the raw tables.

``load`` applies the declared schema and never infers types. Before reading it
checks the files' own column types, so a file with a missing or retyped column
fails the job instead of yielding NULLs or silently widened values.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from hopledger.sources.schemas import SCHEMAS

# Mismatches named in the error of a failed read.
SHOWN_PROBLEMS = 20


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _strip_nullability(dtype):
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype])
    if isinstance(dtype, ArrayType):
        return ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, MapType):
        return MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def _mismatches(found: StructType, name: str) -> list[str]:
    """Declared columns of table ``name`` that ``found`` lacks or holds with another type."""
    types = {f.name: _strip_nullability(f.dataType) for f in found}
    problems = []
    for field in SCHEMAS[name]:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def _footer_mismatches(name: str):
    """A ``mapInPandas`` function from file addresses to the mismatches in their footers."""
    def check(batches):
        for batch in batches:
            found = []
            for uri in batch["file"]:
                store, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                footer = from_arrow_schema(pq.read_schema(path, filesystem=store))
                found += [f"{uri}: {problem}" for problem in _mismatches(footer, name)]
            yield pd.DataFrame({"problem": found}, dtype=object)
    return check


def verify_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every file holds every declared column with its type.

    Spark infers a schema from one file. The footers of a table of several
    files are therefore read in tasks, through Arrow's file systems.
    """
    table = spark.read.parquet(path)
    problems = _mismatches(table.schema, name)
    files = table.inputFiles()
    if not problems and len(files) > 1:
        tasks = min(len(files), spark.sparkContext.defaultParallelism)
        footers = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
        found = footers.mapInPandas(_footer_mismatches(name), "problem string").limit(SHOWN_PROBLEMS)
        problems = [row.problem for row in found.collect()]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load(spark: SparkSession, data_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema."""
    path = table_path(data_dir, name)
    if verify:
        verify_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
