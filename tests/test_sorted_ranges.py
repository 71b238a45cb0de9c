"""Exact quantiles, neighbours and numbers over sorted ranges, against the same on one sorted list."""

import random

import pytest
from pyspark.sql import functions as F

from cardlake.operators.ordering import number_rows, with_next
from cardlake.operators.profiling import describe_numeric, exact_quantiles


@pytest.mark.parametrize("partitions", [1, 7, None])
def test_quantiles_equal_percentile(spark, partitions):
    rng = random.Random(4)
    rows = [(rng.choice([None, 5.0, 5.0, rng.uniform(-9, 9)]), rng.randrange(4), None if i else 3, None) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b int, one int, none double")
    shares = [0.0, 0.25, 0.5, 0.77, 1.0]
    want = df.agg(*[F.percentile(c, shares).alias(c) for c in ("a", "b", "one")]).first().asDict()
    found = {r.column_name: r.quantiles for r in exact_quantiles(df, df.columns, shares, partitions).collect()}
    assert found == {c: pytest.approx(q) for c, q in want.items()}


def test_describe_lists_columns_without_values(spark):
    found = describe_numeric(spark.createDataFrame([(1, None), (2, None)], "a int, b double")).collect()
    assert [(r.column_name, r["count"], r.q1, r.median, r.q3) for r in found] == [("a", 2, 1.25, 1.5, 1.75), ("b", 0, None, None, None)]


@pytest.mark.parametrize("partitions", [1, 5, None])
def test_rows_meet_the_next_one_across_ranges(spark, partitions):
    ids = random.Random(6).sample(range(1000), 60)
    df = spark.createDataFrame([(i, [float(i), None] if i % 7 else None) for i in ids], "id int, v array<double>")
    found = sorted((r.row.id, r.row.v, r.next and (r.next.id, r.next.v)) for r in with_next(df, ["id"], partitions).collect())
    rows = [(i, [float(i), None] if i % 7 else None) for i in sorted(ids)]
    assert found == [(*row, following) for row, following in zip(rows, [*rows[1:], None])]
    assert with_next(df.limit(0), ["id"], partitions).count() == 0


def test_numbers_do_not_depend_on_the_number_of_ranges(spark):
    df = spark.range(100).select((F.col("id") * 37 % 100).alias("id"))
    for partitions in (1, 9, None):
        assert all(r.n == r.id + 1 for r in number_rows(df, ["id"], "n", partitions=partitions).collect())
