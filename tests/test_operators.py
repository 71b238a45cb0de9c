"""Table operators on small made-up tables, including skewed keys, ties and nulls."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cardlake.operators import maintenance, ordering, profiling, relational


def test_number_rows_is_gap_free_under_skew(spark):
    # A third of the rows share one key value, the rest are spread out; ids break ties.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97:03d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key string")
    out = ordering.number_rows(df, ["key", "id"], partitions=7).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    got = sorted(out, key=lambda r: r.row_number)
    assert [r.row_number for r in got] == list(range(1, 3001))
    assert [(r.id, r.key) for r in got] == expected


def test_number_rows_skip(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id long")
    out = ordering.number_rows(df, ["id"], skip=3).orderBy("row_number").collect()
    assert [(r.id, r.row_number) for r in out] == [(i, i - 2) for i in range(3, 10)]


def test_top_k_ties_and_head_tail(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), (None, 3)], "k string, n int")
    top = ordering.top_k(df, [F.col("n").desc(), F.col("k").asc_nulls_last()], 2).collect()
    assert [(r.rank, r.k) for r in top] == [(1, "a"), (2, "b")]
    nums = spark.createDataFrame([(i,) for i in range(8)], "i int")
    assert [r.i for r in ordering.tail(nums, ["i"], 3).orderBy("position").collect()] == [5, 6, 7]
    assert [r.i for r in ordering.head(nums, ["i"], 2).orderBy("position").collect()] == [0, 1]


def test_insert_or_ignore_keeps_existing_and_is_idempotent(spark):
    existing = spark.createDataFrame([("a", "old", 0)], "email string, name string, seq int")
    new = spark.createDataFrame([("a", "x", 1), ("b", "first", 2), ("b", "second", 3), ("B", "caps", 4)],
                                "email string, name string, seq int")
    once = maintenance.insert_or_ignore(existing, new, "email", ["seq"])
    twice = maintenance.insert_or_ignore(once, new, "email", ["seq"])
    expected = [("B", "caps", 4), ("a", "old", 0), ("b", "first", 2)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_update_rows_applies_nulls_and_reports(spark):
    users = spark.createDataFrame([("a", "ann", "p1"), ("b", "bob", "p2"), ("c", "cy", "p3")],
                                  "email string, name string, password string")
    changes = spark.createDataFrame([("a", None, "p1", 1, 1), ("a", "ann2", "p1", 1, 0), ("b", "bob", "p2", 2, 5),
                                     ("z", "zed", "p", 1, 1)],
                                    "email string, name string, password string, batch int, seq int")
    out = {r.email: r for r in maintenance.update_rows(users, "email", changes, ["name", "password"],
                                                      ["batch", "seq"]).collect()}
    assert (out["a"].name, out["a"].matched, out["a"].changed) == (None, True, True)
    assert (out["b"].name, out["b"].matched, out["b"].changed) == ("bob", True, False)
    assert (out["c"].matched, out["c"].changed) == (False, False)
    assert "z" not in out


def test_flag_existing_null_never_matches(spark):
    users = spark.createDataFrame([("a", "p"), ("b", None)], "email string, password string")
    probes = spark.createDataFrame([(1, "a", "p"), (2, "a", "P"), (3, "b", None)], "id int, email string, password string")
    got = {r.id: r.ok for r in maintenance.flag_existing(probes, users, ["email", "password"], "ok").collect()}
    assert got == {1: True, 2: False, 3: False}


def test_check_constraints_counts(spark):
    df = spark.createDataFrame([(1, "ab"), (1, None), (None, "abcd"), (2, "x")], "id int, s string")
    out = {(r.column_name, r.rule): r.violations
           for r in maintenance.check_constraints(df, "t", "id", ["s"], {"s": 3}).collect()}
    assert out == {("id", "primary_key"): 3, ("s", "not_null"): 1, ("s", "max_length"): 1}


def test_find_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id int, k int")
    parent = spark.createDataFrame([(10,)], "k int")
    assert [r.id for r in maintenance.find_orphans(child, parent, "k", "k").collect()] == [2]


def test_find_orphans_never_gathers_the_rows_of_a_common_key(spark, monkeypatch):
    monkeypatch.setattr(maintenance, "checkpointed", lambda df: df)  # the plan then shows both steps
    child = spark.range(20_000).selectExpr("id", "if(id < 19000, 1, id) AS k")
    parent = spark.range(19_500).selectExpr("id AS k")
    found = maintenance.find_orphans(child, parent, "k", "k")
    assert sorted(r.id for r in found.collect()) == list(range(19_500, 20_000))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "strategy=broadcast" in plan


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(1, 41, 500).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    out = profiling.histogram(df, "v", 6).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=6)
    assert [r["count"] for r in out] == counts.tolist()
    assert np.allclose([r.low for r in out], edges[:-1]) and np.allclose([r.high for r in out], edges[1:])
    width = edges[1] - edges[0]
    assert np.allclose([r.density for r in out], counts / (len(values) * width))
    shares = [r.cumulative_share for r in profiling.cumulative_histogram(df, "v", 6).orderBy("bin").collect()]
    assert np.allclose(shares, np.cumsum(counts) / len(values))


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    out = profiling.histogram(const, "v", 6).orderBy("bin").collect()
    assert out[0].low == 4.5 and out[-1].high == 5.5 and sum(r["count"] for r in out) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert profiling.histogram(empty, "v", 6).count() == 0


def test_describe_matches_pandas(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, 3.0, 4.0, None], "b": [7.0, None, None, None, None]})
    row = {r.column_name: r for r in profiling.describe_numeric(spark.createDataFrame(pdf)).collect()}
    d = pdf["a"].describe()
    assert (row["a"]["count"], row["a"].q1, row["a"].median, row["a"].q3) == (4, d["25%"], d["50%"], d["75%"])
    assert abs(row["a"]["std"] - d["std"]) < 1e-12
    assert row["b"]["count"] == 1 and row["b"]["std"] is None


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a long, b string")
    out = [tuple(r) for r in profiling.profile_columns(df).orderBy("position").collect()]
    assert out == [(1, "a", "bigint", 2, 2, 2), (2, "b", "string", 1, 2, 2)]


def test_fill_nulls_casts_numbers_to_text(spark):
    df = spark.createDataFrame([(1,), (None,)], "phone long")
    assert [r.phone for r in relational.fill_nulls(df, {"phone": "Unknown"}).collect()] == ["1", "Unknown"]


def test_join_left_suffixes_only_clashes(spark):
    left = spark.createDataFrame([("x", "c1", 10)], "label string, course string, fee int")
    right = spark.createDataFrame([("x", "c2", 5)], "label string, course string, discount int")
    out = relational.join_left(left, right, ["label"])
    assert out.columns == ["label", "course_x", "fee", "course_y", "discount"]


def test_flatten_structs(spark):
    df = spark.createDataFrame([((1, (2, "z")), [1])], "a struct<b: int, c: struct<d: int, e: string>>, arr array<int>")
    assert relational.flatten_structs(df).columns == ["a.b", "a.c.d", "a.c.e", "arr"]


def test_filters_by_criteria(spark):
    df = spark.sql("SELECT 1 id, 'Ab' name, named_struct('b', named_struct('c', 5)) a UNION ALL SELECT 2, 'ab', null UNION ALL SELECT 3, null, null")

    def ids(found):
        return sorted(r.id for r in found.collect())

    assert ids(relational.filter_equals(df, {"name": "ab"})) == [2]
    assert ids(relational.filter_equals(df, {"name": "AB"}, ignore_case=["name"])) == [1, 2]
    assert ids(relational.filter_equals(df, {"name": "AB", "id": 2}, ignore_case=["name"])) == [2]
    assert ids(relational.filter_nested(df, {"a.b.c": 5})) == [1] and not ids(relational.filter_nested(df, {"a.b.c": 6}))
    assert relational.select_by_position(df, 1).columns == ["name", "a"]
    assert relational.select_by_position(df, -3, -1).columns == ["id", "name"]


def test_outer_joins_keep_unmatched_rows_of_their_side(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    right = spark.createDataFrame([(2, "c"), (3, "d")], "id int, v string")
    assert sorted(map(tuple, relational.join_left(left, right, ["id"]).collect())) == [(1, "a", None), (2, "b", "c")]
    assert sorted(map(tuple, relational.join_right(left, right, ["id"]).collect())) == [(2, "b", "c"), (3, None, "d")]
