"""Plan shape: one scan per profile, pruned columns, no Python in JVM-only jobs."""

from sparkfold.plans import collection, jobs, matrices, text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_scans_once_and_prunes(spark, root):
    plan = _plan(collection.profile_collection(spark, root))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan
    scan = [line for line in _plan(collection.field_value_counts(spark, root)).splitlines()
            if "FileScan parquet" in line][0]
    assert "sex" in scan and "name" not in scan and "ticket" not in scan


def test_jvm_only_jobs_have_no_python(spark, root):
    for df in (collection.profile_collection(spark, root), jobs.job_status(spark, root),
               jobs.job_state_timeline(spark, root), matrices.multiply_pairs(spark, root),
               matrices.multiply_blocked(spark, root), text.changelog_word_counts(spark, root)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_scan(spark, root):
    plan = _plan(matrices.collapse_cell_draws(spark, root))
    assert "PushedFilters: [IsNotNull(row), IsNotNull(col), IsNotNull(val), Not(EqualTo(val,0))" in plan
