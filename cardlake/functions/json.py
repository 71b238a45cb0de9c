"""JSON values held as text: type-checked reads through VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.text import col_of

NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def json_kind(doc, path: str) -> Column:
    """The JSON type at ``path`` of a VARIANT column (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(F.try_variant_get(col_of(doc), path, "variant"))


def json_number(doc, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number; quoted numbers, booleans and nulls give null."""
    kind = json_kind(doc, path)
    return F.when(kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL"), F.try_variant_get(col_of(doc), path, "double"))


def json_integer(doc, path: str, spark_type: str = "bigint") -> Column:
    """The value at ``path`` when it is a JSON integer (not ``2018.0``, not ``"7"``)."""
    return F.when(json_kind(doc, path) == "BIGINT", F.try_variant_get(col_of(doc), path, spark_type))


def keep_numeric(df, json_col: str, path: str, name: str = "value"):
    """Rows whose JSON text has a number at ``path``, with that number; malformed records are skipped."""
    doc = F.try_parse_json(F.col(json_col))
    return df.withColumn(name, json_number(doc, path)).where(F.col(name).isNotNull())
