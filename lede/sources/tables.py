"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lede.schemas import KB_ENTITIES, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Parquet timestamps written without a zone adjustment may be read either way.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps) and isinstance(stored, stamps):
        return True
    if isinstance(declared, T.MapType) and isinstance(stored, T.MapType):
        return _compatible(declared.keyType, stored.keyType) and _compatible(
            declared.valueType, stored.valueType
        )
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(declared.elementType, stored.elementType)
    return False


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet at ``path`` with ``schema``, failing on a missing column.

    Reading with a user schema alone would fill a missing column with nulls;
    the stored schema is checked first (a footer read, no data scan).
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _compatible(f.dataType, stored[f.name]):
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known input tables of ``tables_dir`` by name."""
    return read_declared(spark, table_path(tables_dir, name), TABLES[name])


def read_entities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The entity catalogue as stored: ids, type, label and sitelink maps, modified.

    ``fmt`` is "parquet" (schema checked against the files) or "json" (one
    entity object per line, read with the declared schema and FAILFAST, so a
    malformed line stops the read instead of becoming a null row).
    """
    if fmt == "json":
        return spark.read.schema(KB_ENTITIES).option("mode", "FAILFAST").json(path)
    if fmt != "parquet":
        raise ValueError(f"unsupported entity format {fmt!r}")
    return read_declared(spark, path, KB_ENTITIES)


# The entity catalogue as read, stated in SQL over the raw table (DuckDB dialect).
READ_ENTITIES_SQL = "SELECT entity_id, type, labels, sitelinks, modified FROM kb_entities"
