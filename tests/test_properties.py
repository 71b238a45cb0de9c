"""Property tests: results do not depend on partitioning, and keyed inserts are idempotent."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.operators import maintenance, ordering

keys = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "hot", "hot", "hot"]), st.integers(0, 50)),
                min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(keys, st.integers(1, 9), st.integers(0, 5))
def test_numbering_matches_python_for_any_partitioning(spark, rows, partitions, skip):
    rows = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id long, k string, v long").repartition(partitions)
    got = sorted((r.row_number, r.id) for r in ordering.number_rows(df, ["k", "v", "id"], skip=skip,
                                                                   partitions=partitions).collect())
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))[skip:]
    assert got == [(n + 1, r[0]) for n, r in enumerate(ordered)]


@settings(max_examples=15, deadline=None)
@given(keys, keys, st.integers(1, 6))
def test_insert_or_ignore_is_idempotent(spark, existing, new, partitions):
    table = {}
    for k, v in existing:
        table.setdefault(k, v)
    old = spark.createDataFrame([(k, v, -1) for k, v in table.items()], "k string, v long, seq long")
    batch = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(new)], "k string, v long, seq long")
    once = maintenance.insert_or_ignore(old, batch, "k", ["seq"]).repartition(partitions)
    twice = maintenance.insert_or_ignore(once, batch, "k", ["seq"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    expected = dict(table)
    for k, v in new:
        expected.setdefault(k, v)
    assert {r.k: r.v for r in once.collect()} == expected
