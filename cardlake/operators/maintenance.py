"""Keyed table upkeep as set operations that return the next version of a table.

Tables here are immutable files, so an "update" is a join that produces the
next snapshot; callers write it to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.ordering import number_rows
from cardlake.session import broadcast_if_bounded, checkpointed


def first_per_key(df: DataFrame, key: Sequence[str] | str, order_by: Sequence) -> DataFrame:
    """One row per key, the first in the given order."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def insert_or_ignore(existing: DataFrame, new: DataFrame, key: str, order_by: Sequence) -> DataFrame:
    """Add rows whose key is not in ``existing``; among new rows with one key the first in order wins.

    Existing rows always win. Done as one shuffle: both sides ranked per key
    with existing rows first. Running it again with the same new rows changes nothing.
    """
    ranked = (existing.withColumn("_side", F.lit(0))
              .unionByName(new.select(*existing.columns).withColumn("_side", F.lit(1))))
    return first_per_key(ranked, key, ["_side", *order_by]).drop("_side")


def update_rows(df: DataFrame, key: str, changes: DataFrame, columns: Sequence[str], order_by: Sequence
                ) -> DataFrame:
    """Set ``columns`` from ``changes`` by key (last change in order wins); never inserts.

    Adds ``matched`` (some change had the key) and ``changed`` (a set column now
    differs, null counting as a value). Nulls in a change are applied.
    """
    last = (changes.select(key, *columns, *[c for c in order_by if isinstance(c, str) and c not in columns])
            .withColumn("_last", F.row_number().over(
                Window.partitionBy(key).orderBy(*[F.col(c).desc() if isinstance(c, str) else c for c in order_by])))
            .where(F.col("_last") == 1)
            .select(key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit")))
    joined = df.join(last, key, "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    changed = F.lit(False)
    for c in columns:
        changed = changed | (matched & ~F.col(c).eqNullSafe(F.col(f"_new_{c}")))
    out = joined.select(
        *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
          for c in df.columns],
        matched.alias("matched"), changed.alias("changed"))
    return out


def flag_existing(probes: DataFrame, df: DataFrame, on: Sequence[str], name: str = "exists") -> DataFrame:
    """Each probe with a flag: some row of ``df`` equals it on every column of ``on`` (null never matches)."""
    keys = df.select(*on).distinct().withColumn("_found", F.lit(True))
    return (probes.join(keys, list(on), "left")
            .withColumn(name, F.coalesce(F.col("_found"), F.lit(False))).drop("_found"))


def set_fields(df: DataFrame, key: str, edits: DataFrame, field_map: Mapping[str, str]) -> DataFrame:
    """Apply at most one winning edit per key and field: ``edits`` has (key, FIELD, value).

    ``field_map`` maps an edit's FIELD name to the column it sets. A null
    value sets the column to null. Adds ``matched`` (the key had an edit) and
    ``changed`` (some value differs after the edit, null counting as a value).
    """
    aggs = []
    for field, column in field_map.items():
        hit = F.col("FIELD") == F.lit(field)
        aggs += [F.max(hit).alias(f"_has_{column}"), F.max(F.when(hit, F.col("value"))).alias(f"_val_{column}")]
    pivoted = edits.groupBy(key).agg(*aggs).withColumn("_hit", F.lit(True))
    joined = df.join(pivoted, key, "left")
    columns = set(field_map.values())
    new = {c: F.when(F.coalesce(F.col(f"_has_{c}"), F.lit(False)), F.col(f"_val_{c}")).otherwise(F.col(c))
           for c in columns}
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~new[c].eqNullSafe(F.col(c))
    return joined.select(*[new[c].alias(c) if c in columns else F.col(c) for c in df.columns],
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"), changed.alias("changed"))


def latest_edits(edits: DataFrame, key: str, field: str, order_by: Sequence[str]) -> DataFrame:
    """The winning edit per (key, field): largest by ``order_by`` (compared in that order)."""
    w = Window.partitionBy(key, field).orderBy(*[F.col(c).desc() for c in order_by])
    return edits.withColumn("_win", F.row_number().over(w)).where(F.col("_win") == 1).drop("_win")


def check_constraints(df: DataFrame, table: str, key: str | None = None, not_null: Sequence[str] = (),
                      max_length: Mapping[str, int] | None = None) -> DataFrame:
    """Violation counts per column and rule (primary_key, not_null, max_length), zeros included.

    Not-null and length counts come from one aggregate over the table; the key
    rule counts rows whose key is null or appears on more than one row.
    """
    max_length = dict(max_length or {})
    checks: list[tuple[str, str, Column, int | None]] = []
    for c in not_null:
        checks.append((c, "not_null", F.count_if(F.col(c).isNull()), None))
    for c, n in max_length.items():
        checks.append((c, "max_length", F.count_if(F.length(F.col(c)) > n), n))
    parts = []
    if checks:
        counts = df.agg(*[expr.alias(f"_c{i}") for i, (_, _, expr, _) in enumerate(checks)])
        stack = ", ".join(f"'{c}', '{rule}', CAST({'NULL' if n is None else n} AS INT), _c{i}"
                          for i, (c, rule, _, n) in enumerate(checks))
        parts.append(counts.selectExpr(
            f"stack({len(checks)}, {stack}) AS (column_name, rule, max_length, violations)"))
    if key is not None:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        bad = per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))),
                                     F.lit(0)).alias("violations"))
        parts.append(bad.select(F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"),
                                F.lit(None).cast("int").alias("max_length"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table).alias("table_name"), "column_name", "rule", "max_length",
                      F.col("violations").cast("bigint").alias("violations"))


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null key has no parent row.

    Checked on distinct keys. The broken ones, if few enough, are sent to the
    child rows, so the rows of a very common key are never gathered in one task.
    """
    keys = child.select(child_key).where(F.col(child_key).isNotNull()).distinct()
    known = parent.select(F.col(parent_key).alias(child_key), F.lit(True).alias("_known"))
    # Spark would move an anti join below the distinct, where it meets every child row.
    missing = checkpointed(keys.join(known, child_key, "left").where(F.col("_known").isNull()).select(child_key))
    return child.join(broadcast_if_bounded(missing), child_key, "left_semi")


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Supply columns that are absent; columns present keep their values, nulls included."""
    return df.withColumns({c: F.lit(v) for c, v in defaults.items() if c not in df.columns})


def assign_ids(rows: DataFrame, start_after: Column | int, order_by: Sequence, name: str) -> DataFrame:
    """Give rows consecutive ids ``start_after + 1, + 2, ...`` in the given order, without gaps.

    ``start_after`` may be a scalar-subquery column such as ``df.select(max(id)).scalar()``.
    """
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = number_rows(rows, order_by, "_n")
    return numbered.withColumn(name, (base + F.col("_n")).cast("bigint")).drop("_n")
