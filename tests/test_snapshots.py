"""Snapshots: replay of every date, restated scores and comparisons."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

from servicelens import jobs
from servicelens.plans import indicators, refresh
from servicelens.sources.inputs import Inputs


def test_restated_scores_by_hand(spark):
    card = "fiscal_yr string, org_id long, department_en string, department_fr string, " + ", ".join(
        f"{m} double" for m in refresh.SCORES)
    live = [("2022-2023", 1, "A", "A", 50.0, 10.0, None, 7.0, 0.0), ("2022-2023", 2, "B", "B", 1.0, None, None, None, None),
            ("2025-2026", 1, "A", "A", 99.0, 1.0, 1.0, 1.0, 1.0)]
    then = [("2024-06-01", "2022-2023", 1, "A", "A", 50.0000001, 20.0, None, None, 0.0),
            ("2024-06-01", "2022-2023", 3, "C", "C", None, 3.0, None, None, None),
            ("2025-06-01", *live[0]), ("2025-06-01", *live[1])]
    found = refresh.restated_scores(
        spark.createDataFrame(then, "d string, " + card).selectExpr("CAST(d AS date) AS snapshot_date", "* except (d)"),
        spark.createDataFrame(live, card))
    assert sorted((str(r[0]), *r[1:3], *r[5:]) for r in found.collect()) == [
        ("2024-06-01", "2022-2023", 1, "maf2_score", 20.0, 10.0), ("2024-06-01", "2022-2023", 1, "maf6_score", None, 7.0),
        ("2024-06-01", "2022-2023", 2, "maf1_score", None, 1.0), ("2024-06-01", "2022-2023", 3, "maf2_score", 3.0, None)]


def test_replayed_scorecards_equal_one_run_per_date(spark, sf0001, scratch):
    inputs = Inputs(spark, sf0001)
    dates = sorted(str(r[0]) for r in inputs["services_snapshot"].select("snapshot_date").distinct().collect())
    tables = refresh.frozen_tables(inputs, dates, f"{scratch}/frozen")
    together = indicators.org_scorecard(tables["si"], tables["ss"], ["snapshot_date"])
    assert len(dates) > 1
    for date in dates:
        alone = indicators.org_scorecard(*jobs.in_scope(refresh.frozen_inputs(inputs, date)))
        mine = together.where(f"snapshot_date = '{date}'").drop("snapshot_date")
        assert alone.count() > 0 and mine.exceptAll(alone).isEmpty() and alone.exceptAll(mine).isEmpty()


def test_comparison_of_a_changed_snapshot(spark, sf0001, scratch):
    """A folder whose only snapshot equals the live reports but for given cells."""
    folder = f"{scratch}/changed"
    os.mkdir(folder)
    for file in os.listdir(sf0001):
        # Contents only, since the inputs may be read-only.
        shutil.copyfile(f"{sf0001}/{file}", f"{folder}/{file}")
    services = spark.read.parquet(f"{sf0001}/services.parquet")
    columns = spark.read.parquet(f"{sf0001}/services_snapshot.parquet").drop("snapshot_date").columns
    some = services.where("service_scope = 'EXTERN'").groupBy("fiscal_yr", "service_id", "owner_org").count().where("count = 1")
    year, service, org = some.orderBy("service_id").first()[:3]
    here = f"fiscal_yr = '{year}' AND service_id = '{service}' AND owner_org = '{org}'"
    changed = services.select(*columns).selectExpr(
        "DATE'2026-06-01' AS snapshot_date", *(
            f"CASE WHEN {here} THEN '{value}' ELSE {c} END AS {c}" if (value := {
                "special_remarks_en": "", "num_website_visits": "0.12345678904"}.get(c)) is not None else c for c in columns))
    live = services.selectExpr(*(
        f"CASE WHEN {here} THEN '{value}' ELSE {c} END AS {c}" if (value := {
            "special_remarks_en": "said", "num_website_visits": "0.12345678901"}.get(c)) else c for c in services.columns))
    for name, df in (("services_snapshot", changed), ("services", live)):
        df.write.parquet(f"{folder}/new/{name}.parquet")
        spark.read.parquet(f"{folder}/new/{name}.parquet").toPandas().to_parquet(f"{folder}/{name}.parquet")
    rows = jobs.snapshot_service_diff(spark, folder).where("section <> 'fields_only'").collect()
    assert sorted((r.field, r.base_value, r.comp_value, r.section) for r in rows) == [
        ("num_website_visits", "0.12345678904", "0.12345678901", "diffs"), ("special_remarks_en", "", "said", "diffs")]
