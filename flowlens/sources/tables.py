"""Reading the inputs with their declared schemas.

``read_table`` accepts a Parquet path (file or directory) or a catalog table
name.  It checks the physical schema against the declared one before any data
is read: a missing column or a type that cannot be widened to the declared one
raises :class:`SchemaMismatch` naming the column.  Extra columns are ignored,
and the ``select`` keeps Parquet column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """The stored data cannot be read with the declared schema."""


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    if isinstance(wanted, T.StringType):
        return isinstance(found, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(wanted, T.LongType):
        return isinstance(found, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(wanted, T.IntegerType):
        return isinstance(found, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(wanted, T.DecimalType):
        if isinstance(found, T.DecimalType):
            return (found.scale <= wanted.scale
                    and found.precision - found.scale <= wanted.precision - wanted.scale)
        return isinstance(found, (T.IntegerType, T.ShortType, T.ByteType)) and wanted.precision - wanted.scale >= 10
    if isinstance(wanted, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    if isinstance(wanted, T.DateType):
        return isinstance(found, T.DateType)
    return False


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order, casting safe widenings."""
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{what}: missing declared column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        have = found[field.name]
        if not _compatible(have, field.dataType):
            raise SchemaMismatch(
                f"{what}: column {field.name} has type {have.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}")
        c = F.col(field.name)
        cols.append(c if have == field.dataType else c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read ``source`` (Parquet path or catalog table name) with ``schema``."""
    what = what or source
    if "/" not in source and ":" not in source and spark.catalog.tableExists(source):
        raw = spark.table(source)
    else:
        try:
            raw = spark.read.parquet(source)
        except Exception as exc:
            raise SchemaMismatch(f"{what}: cannot read {source}: {exc}") from exc
    return conform(raw, schema, what)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the named inputs (``contributions``, ``candidates``, ...) under ``tables_dir``."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS[name], name)


def scan_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contributions row, unchanged, with the 22 declared columns."""
    return read_input(spark, tables_dir, "contributions")
