"""Reports over the years: hand-computed rows, and every job run once on the
small inputs and on those full of nulls and repeats."""

from __future__ import annotations

import pytest

from servicelens import jobs
from servicelens.plans import quality


def _flags(spark, rows, rules):
    return spark.createDataFrame(rows, "fiscal_yr string, org_id long, " + ", ".join(f"{r} boolean" for r in rules))


def test_addresses_are_trimmed_of_any_white_space(spark):
    rows = [("http://a.example/x\t\n", False), (" https://b.example", False), ("http://a b", True), (" \t", True),
            ("http://x.example/http://y", True), ("ftp://c.example", True), ("http://d.example/é", True)]
    found = spark.createDataFrame(rows, "uri string, bad boolean").where(f"bad <> {quality.malformed_uri_sql('uri')}")
    assert found.count() == 0


@pytest.mark.parametrize("name", [
    "uri_status_audit", "quality_scorecard", "service_turnover", "program_unit_costs", "funding_revisions", "code_usage",
    "data_dictionary_fields", "data_dictionary_choices", "published_round_trip", "snapshot_standard_diff"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_runs_whole(spark, data_root, name, folder):
    assert getattr(jobs, name)(spark, str(data_root / folder)).count() > 0


def test_scorecard_rows_add_up(spark, sf0001):
    card = jobs.quality_scorecard(spark, sf0001)
    checked = {r.rule: r.n for r in card.groupBy("rule").agg({"rows_checked": "sum"}).toDF("rule", "n").collect()}
    services, standards = jobs.merge_services(spark, sf0001).count(), jobs.merge_standards(spark, sf0001).count()
    assert checked == {**dict.fromkeys(quality.SERVICE_FLAGS, services), **dict.fromkeys(quality.STANDARD_FLAGS, standards)}
