"""Invariants: snapshot diffs, publishing round trips, partition-count
independence and row conservation."""

from __future__ import annotations

import datetime as dt

import pytest

from servicelens import jobs


def _table(spark, rows):
    return spark.createDataFrame(rows, "k string, a string, b string")


def test_report_files_are_read_by_header(spark, scratch):
    from pathlib import Path

    from servicelens.sources.inputs import read_report_csv
    # Made-up report cells with the characters a file must carry.
    texts = {"a.csv": 'service_id,fiscal_yr,extra,owner_org\n" 7 ",2023-2024,x,"A ""b"", c\nd"\n',
             "b.csv": 'fiscal_yr,service_id\n2024-2025,NA\n2024-2025,\n', "none.csv": ""}
    files = []
    for name, text in texts.items():
        files.append(f"{scratch}/{name}")
        Path(files[-1]).write_text(text, encoding="utf-8")
    found = read_report_csv(spark, files, "services")
    assert "extra" not in found.columns and "service_name_en" in found.columns
    rows = sorted((tuple(r) for r in found.select("fiscal_yr", "service_id", "owner_org").collect()), key=str)
    assert rows == [("2023-2024", " 7 ", 'A "b", c\nd'), ("2024-2025", "NA", None), ("2024-2025", None, None)]


def test_a_missing_input_is_read_from_its_copy(spark, sf0001, scratch):
    inputs = jobs.Inputs(spark, f"{scratch}/no-such-folder", backup=sf0001)
    assert inputs["org_aliases"].count() > 0 and inputs.read_from == {"org_aliases": sf0001}


def test_an_empty_source_is_reported(spark, sf0001):
    inputs = jobs.Inputs(spark, sf0001)
    empty = inputs.with_overrides("test", services_legacy=inputs["services_legacy"].where("false"))
    from servicelens.plans import checks
    found = {r.source: r for r in checks.merge_row_reconciliation(
        empty, jobs.harmonised_services(empty, tag_source=True), jobs.harmonised_standards(empty, tag_source=True)).collect()}
    assert len(found) == 4 and found["services_legacy"].source_rows == 0 and not found["services_legacy"].passed


def test_numbers_are_told_from_lookalikes(spark):
    from servicelens.plans import checks
    df = spark.createDataFrame([("12d", "NaN", "1.5", "7"), ("1", "2", "3", "8")], "a string, b string, c string, d string")
    assert [r.datatype for r in checks.type_profile({"t": df}).collect()] == ["string", "string", "float", "int"]


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in jobs.org_reconciliation(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in jobs.org_reconciliation(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0


def test_merge_conserves_resolved_rows(spark, sf0001):
    recon = {r.source: r for r in jobs.merge_row_reconciliation(spark, sf0001).collect()}
    si_all = jobs.harmonised_services(jobs.Inputs(spark, sf0001))
    assert recon["services"].merged_rows + recon["services_legacy"].merged_rows == si_all.count()


def test_approximate_service_counts_are_close(spark, data_root):
    from pyspark.sql import functions as F
    root = str(data_root / "sf0.1")
    approx = jobs.approx_service_counts(spark, root)
    si, _ = jobs.in_scope(jobs.Inputs(spark, root))
    exact = (si.where("fiscal_yr IS NOT NULL AND org_id IS NOT NULL").groupBy("fiscal_yr", "org_id")
             .agg(F.expr("count(DISTINCT service_id) AS exact"), F.expr("count(1) AS n")))
    rows = approx.join(exact, ["fiscal_yr", "org_id"], "full").collect()
    assert rows
    for r in rows:
        assert r.rows == r.n
        if r.exact <= 100:
            assert r.approx_services == r.exact
        else:
            assert abs(r.approx_services - r.exact) <= 0.05 * r.exact


def test_contract_check_modes(spark):
    from servicelens.plans import checks
    profile = spark.createDataFrame(
        [("si.csv", "a", "int"), ("si.csv", "b", "string"), ("si.csv", "c", "float"),
         ("other.csv", "z", "int")], "file_name string, fields string, datatype string")
    contract = checks.contract_rows(spark, {"si.csv": (("a", "int"), ("b", "int"), "d")})
    subset = sorted(tuple(r) for r in checks.contract_check(profile, contract, "subset").collect())
    assert subset == [("si.csv", "b", "retyped", "int", "string"),
                      ("si.csv", "d", "missing", None, None)]
    exact = sorted(tuple(r) for r in checks.contract_check(profile, contract, "exact").collect())
    assert exact == sorted(subset + [("si.csv", "c", "extra", None, "float")])
