"""Plan checks: no Python in the row path, no cartesian products, filters
and column pruning reach the scans, and the ranking keeps a per-task top-k."""

from __future__ import annotations

import re

import pytest

from servicelens import jobs

JOBS = ["merge_services", "org_scorecard", "annual_scorecard", "metric_pack", "top_services",
        "org_reconciliation", "service_quality_flags", "plan_actual_timeline", "uri_audit",
        "program_wrong_owner", "extreme_volume_variation"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian_operators(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scans_prune_columns(spark, sf0001):
    df = jobs.channel_availability(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "service_description_en" not in text
    assert "PushedFilters" in text


def test_ranking_limits_each_task(spark, sf0001):
    df = jobs.top_services(spark, sf0001)
    # top_services returns the written table; check the plan that builds it.
    from servicelens.plans import indicators
    si, _ = jobs.in_scope(jobs.Inputs(spark, sf0001))
    text = indicators.top_services(si)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text
    assert df.count() > 0


@pytest.mark.parametrize("name, most", [
    ("annual_scorecard", 1), ("metric_pack_wide", 3), ("volume_variation", 2), ("repeated_service_keys", 1)])
def test_services_are_scanned_few_times(spark, sf0001, name, most):
    from servicelens.plans import checks, indicators, quality
    inputs = jobs.Inputs(spark, sf0001)
    si_all, ss_all = jobs.harmonised_services(inputs), jobs.harmonised_standards(inputs)
    si, _ = jobs.in_scope(inputs)
    df = {"annual_scorecard": lambda: indicators.annual_scorecard(si, ss_all),
          "metric_pack_wide": lambda: indicators.metric_pack_wide(si, ss_all),
          "volume_variation": lambda: quality.volume_variation(si_all),
          "repeated_service_keys": lambda: checks.repeated_service_keys(si_all, ss_all)}[name]()
    assert 0 < plan_text(df).count("/services.parquet") <= most


def test_quality_flags_shuffle_whole_rows_once(spark, sf0001):
    import datetime
    from servicelens.plans import quality
    inputs, name = jobs.Inputs(spark, sf0001), "spark.sql.autoBroadcastJoinThreshold"
    si_all, before = jobs.merge_services(spark, sf0001), spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        df = quality.service_quality_flags(si_all, jobs.harmonised_standards(inputs), inputs["service_registry"],
                                           jobs._programs(inputs), datetime.date(2026, 1, 1), full=True)
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        text = df._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set(name, before)
    widths = [int(n) for n in re.findall(r"\) Exchange\s*\nInput \[(\d+)\]", text)]
    assert sum(n >= len(si_all.columns) for n in widths) == 1
