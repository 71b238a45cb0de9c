"""Session helpers: the shared output folder, size-checked broadcasts and spreading small inputs."""

from cardlake import session


def test_run_dirs_are_new_folders_below_the_shared_folder(spark):
    shared = session.shared_dir(spark)
    first, second = session.run_dir(spark, "job"), session.run_dir(spark, "job")
    assert first != second and first.startswith(shared) and second.startswith(shared)


def test_broadcast_only_below_the_row_bound(spark):
    small = spark.range(10)
    assert session.bounded(small, 10) and not session.bounded(small, 9)
    hinted = session.broadcast_if_bounded(small, 10).join(spark.range(100), "id")
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    assert session.broadcast_if_bounded(small, 5) is small


def test_spread_leaves_wide_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert session.spread(one).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores * 2)
    assert session.spread(wide) is wide


def test_checkpointed_cuts_lineage(spark):
    df = session.checkpointed(spark.range(5).selectExpr("id * 2 AS x"))
    assert sorted(r.x for r in df.collect()) == [0, 2, 4, 6, 8]
    assert "Range" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_large_inputs_are_dealt_out_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    few = spark.range(500)
    assert session.dealt_by(few, "id") is few
    dealt = session.dealt_by(spark.range(20_000), "id")
    assert dealt.rdd.getNumPartitions() == 40 and dealt.distinct().count() == 20_000
