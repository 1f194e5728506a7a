"""Physical plans: pushed filters, pruned scans, partial top-k and no Python in hot paths."""

from pyspark.sql import functions as F

from rxkit.plans import claims, cleaning, fills, registry, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_claims_pushes_filters_into_the_scan(spark, sf001):
    plan = _plan(cleaning.load_clean_claims(spark, sf001))
    assert "IsNotNull(npi)" in plan and "IsNotNull(drug_name)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_top_prescribers_limits_each_state_before_the_shuffle(spark, sf001):
    plan = _plan(reports.top_prescribers(cleaning.load_clean_claims(spark, sf001)))
    assert plan.count("WindowGroupLimit") >= 2


def test_latest_versions_aggregate_instead_of_windowing(spark, sf001):
    for df in (registry.latest_prescriber_profile_job(spark, sf001), fills.fills_current_state_job(spark, sf001)):
        plan = _plan(df)
        assert "Window" not in plan
        assert "Partial" in plan or "partial_max" in plan


def test_exact_median_never_uses_the_exact_percentile_buffer(spark, sf001):
    plan = _plan(claims.cost_outliers(cleaning.load_clean_claims(spark, sf001)))
    assert "percentile_approx" in plan
    assert "percentile(" not in plan.replace("percentile_approx(", "")


def test_city_report_reads_only_needed_columns(spark, sf001):
    df = reports.city_report(cleaning.load_clean_cities(spark, sf001), cleaning.load_clean_claims(spark, sf001))
    schemas = [s for s in df._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in s]
    assert len(schemas) == 2
    for line in schemas:
        assert "total_drug_cost" not in line and "lat:" not in line


def test_merge_latest_keeps_the_table_side_unshuffled(spark):
    from rxkit.operators import merge_latest
    from rxkit.sinks import work_path

    root = work_path(spark, "merge-plan")
    spark.range(5000).select(F.col("id").alias("k"), F.lit(1).alias("t")).write.parquet(f"{root}/table")
    spark.range(0, 10000, 50).select(F.col("id").alias("k"), F.lit(2).alias("t")).write.parquet(f"{root}/changes")
    merged = merge_latest(spark.read.parquet(f"{root}/table"), spark.read.parquet(f"{root}/changes"), ["k"], ["t"])
    text = _plan(merged)
    assert "LeftAnti" in text and "LeftSemi" in text
    assert text.count("BroadcastHashJoin") == 2
    assert merged.count() == 5000 + 100
