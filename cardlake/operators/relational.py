"""Table operators beyond what one DataFrame call does: filters by criteria, joins with suffixes, nested records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.text import strip_ws


def select_by_position(df: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Keep the columns ``df.columns[start:stop]``."""
    return df.select(*df.columns[start:stop])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column. A text replacement on a non-text column casts the column to text first."""
    out = df
    for name, value in values.items():
        if isinstance(value, str) and not isinstance(df.schema[name].dataType, T.StringType):
            out = out.withColumn(name, F.col(name).cast("string"))
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out


def filter_equals(df: DataFrame, criteria: Mapping[str, object], ignore_case: Iterable[str] = ()) -> DataFrame:
    """Rows equal to every criterion; columns in ``ignore_case`` compare under a case-insensitive collation."""
    folded = set(ignore_case)
    cond = F.lit(True)
    for name, value in criteria.items():
        column = F.collate(F.col(name), "UTF8_LCASE") if name in folded else F.col(name)
        cond = cond & (column == F.lit(value))
    return df.where(cond)


def filter_nested(df: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Equality on dotted paths into structs; a missing or null path does not match."""
    cond = F.lit(True)
    for path, value in criteria.items():
        cond = cond & F.coalesce(F.col(path) == F.lit(value), F.lit(False))
    return df.where(cond)


def _suffix_clashes(left: DataFrame, right: DataFrame, on: list[str], suffixes: tuple[str, str]):
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsuf, rsuf = suffixes
    left = left.withColumnsRenamed({c: c + lsuf for c in clash}) if clash else left
    right = right.withColumnsRenamed({c: c + rsuf for c in clash}) if clash else right
    return left, right


def join_left(left: DataFrame, right: DataFrame, on: list[str], suffixes=("_x", "_y")) -> DataFrame:
    """Left outer join; only names found on both sides (other than the keys) get suffixes."""
    left, right = _suffix_clashes(left, right, on, suffixes)
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on: list[str], suffixes=("_x", "_y")) -> DataFrame:
    left, right = _suffix_clashes(left, right, on, suffixes)
    return left.join(right, on, "right")


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named by their path; arrays stay whole."""
    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from walk(field.dataType, path + [field.name])
        else:
            yield path

    cols = []
    for field in df.schema.fields:
        for path in walk(field.dataType, [field.name]):
            ref = F.col(path[0])
            for part in path[1:]:
                ref = ref.getField(part)
            cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def split_fields(df: DataFrame, name: str, sep: str, names: list[str], strip: bool = True) -> DataFrame:
    """Split a line into a fixed number of fields; ``_fields_ok`` flags lines with another count."""
    line = strip_ws(name) if strip else F.col(name)
    parts = F.split(line, rf"\Q{sep}\E", -1)
    return df.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)],
                     (F.size(parts) == len(names)).alias("_fields_ok"))
