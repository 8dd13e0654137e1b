"""Hand-built rows for the rules whose edge cases matter most: online
rules, omnichannel, review gaps, ranking ties, registry reuse, open years,
volume variation, program lists and the finance timeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from servicelens.plans import indicators, quality
from servicelens.plans.harmonize import SI_ALL_COLUMNS
from servicelens.sources.inputs import OS_POINTS

_TEXT = [c for c in SI_ALL_COLUMNS if c not in ("org_id", "service_scope_ext_or_ent")]


def si_rows(spark, rows):
    """Harmonised service rows: every column null unless given."""
    schema = ", ".join(f"`{c}` bigint" if c == "org_id" else
                       (f"`{c}` boolean" if c == "service_scope_ext_or_ent" else f"`{c}` string")
                       for c in SI_ALL_COLUMNS)
    data = [tuple(r.get(c) for c in SI_ALL_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schema)


def points(*values):
    return dict(zip(OS_POINTS, values))


def test_three_online_rules(spark):
    base = {"fiscal_yr": "2023-2024", "org_id": 1, "service_scope": "EXTERN"}
    cases = [points("Y", "Y", "Y", "NA", "NA", "NA"), points("Y", "Y", "Y", "Y", "Y", "N"),
             points("NA", "NA", "NA", "NA", "NA", "NA"), points("Y", "Y", "Y", "Y", "Y", None),
             points(None, None, None, None, None, None)]
    rows = [dict(base, service_id=str(i), **p) for i, p in enumerate(cases)]
    out = {r.service_id: r for r in indicators.online_rules_by_service(si_rows(spark, rows)).collect()}
    assert [out[str(i)].rule_a for i in range(5)] == [True, False, False, True, True]
    assert [out[str(i)].rule_b for i in range(5)] == [True, False, None, True, True]
    assert [out[str(i)].rule_c for i in range(5)] == [True, False, False, False, False]


def test_omnichannel_is_tested_before_zero_filling(spark):
    rows = [{"fiscal_yr": "2023-2024", "org_id": 1, "service_id": "1", "num_phone_enquiries": "0",
             "num_applications_online": "0", "num_applications_in_person": "0"},
            {"fiscal_yr": "2023-2024", "org_id": 1, "service_id": "2", "num_phone_enquiries": "0",
             "num_applications_online": "ND", "num_applications_in_person": "0"}]
    out = indicators.service_features(si_rows(spark, rows)).orderBy("service_id").collect()
    assert [r.omnichannel for r in out] == [True, False]
    assert [r.num_applications_online for r in out] == [0, 0]


def test_review_gap_has_no_lower_bound(spark):
    labels = ["2018-2019", "2017-2018", "2025-2026", "2020-21", "N", None]
    rows = [{"fiscal_yr": "2023-2024", "org_id": 1, "service_id": str(i), "last_service_review": v}
            for i, v in enumerate(labels)]
    out = indicators.review_recency(si_rows(spark, rows)).collect()[0]
    assert out.total_services == 6 and out.services_reviewed_in_past_5_yrs == 2


def test_top_k_keeps_ties(spark):
    rows = [{"fiscal_yr": "2023-2024", "org_id": 1, "service_id": str(i), "service_scope": "EXTERN",
             "num_applications_total": v} for i, v in enumerate(["9", "9", "7", "5"])]
    out = indicators.top_services(si_rows(spark, rows), k=2).collect()
    assert sorted(r.num_applications_rank for r in out) == [1, 1, 2]


def registry(spark, rows):
    return spark.createDataFrame(rows, "service_id string, org_id bigint, date_transferred date")


def test_reused_ids_by_transfer_date(spark):
    si = si_rows(spark, [{"fiscal_yr": "2023-2024", "org_id": 1, "service_id": s}
                         for s in ("10", "11", "12", "13", "14")])
    reg = registry(spark, [("10", 1, dt.date(2024, 3, 31)), ("11", 1, dt.date(2024, 4, 1)),
                           ("12", 1, None), ("13", 2, None)])
    reused = {r.service_id for r in quality.reused_service_ids(si, reg).collect()}
    unregistered = {r.service_id for r in quality.unregistered_service_ids(si, reg).collect()}
    assert reused == {"10", "13"} and unregistered == {"14"}


def test_open_period_boundary(spark):
    si = si_rows(spark, [{"fiscal_yr": "2023-2024", "org_id": 1, "service_id": "1"}])
    ss = spark.createDataFrame([], si.select("fiscal_yr", "org_id", "service_id").schema) \
        .withColumn("service_standard_id", F.lit(None).cast("string"))
    assert quality.open_period_rows(si, ss, dt.date(2024, 4, 1)).count() == 1
    assert quality.open_period_rows(si, ss, dt.date(2024, 4, 2)).count() == 0


def _series(spark, values):
    years = ["2018-2019", "2019-2020", "2020-2021", "2021-2022", "2022-2023"]
    return si_rows(spark, [{"fiscal_yr": y, "org_id": 1, "service_id": "7",
                            "num_applications_total": v} for y, v in zip(years, values)])


def test_extreme_and_flat_volumes(spark):
    def flags(values):
        si = _series(spark, values)
        return (quality.extreme_volume_variation(si).count(), quality.flat_volume_series(si).count())
    assert flags(["100", "102", "98", "140"]) == (0, 0)
    assert flags(["100", "102", "98", "141"]) == (1, 0)
    assert flags(["100", "100", "100", "100"]) == (0, 1)
    assert flags(["100", "100", "100", "101"]) == (1, 0)
    assert flags(["100", "100", "100", "100", "0"]) == (0, 0)
    hist = quality.flat_volume_series(_series(spark, ["100", "100", "100", "100"])).collect()[0].history
    assert hist == "(2018-2019: 100), (2019-2020: 100), (2020-2021: 100), (2021-2022: 100)"


def test_each_latest_row_is_tested_on_its_own(spark):
    rows = [("2018-2019", "100"), ("2019-2020", "100"), ("2020-2021", "100"),
            ("2021-2022", "100"), ("2021-2022", "101"), ("2021-2022", "101"), ("2021-2022", "0")]
    si = si_rows(spark, [{"fiscal_yr": y, "org_id": 1, "service_id": "7", "num_applications_total": v}
                         for y, v in rows])
    extreme = quality.extreme_volume_variation(si).collect()
    flat = quality.flat_volume_series(si).collect()
    assert [r.num_applications_total for r in extreme] == [101, 101]
    assert [r.num_applications_total for r in flat] == [100]
    assert flat[0].history.count("(2021-2022: ") == 4


def test_volumes_near_the_largest_number_are_tested_exactly(spark):
    for big in (4 * 10 ** 18, 9 * 10 ** 18):
        same = [str(big)] * 3
        one_more, equal = _series(spark, [*same, str(big + 1)]), _series(spark, [*same, str(big)])
        assert quality.extreme_volume_variation(one_more).count() == 1
        assert quality.flat_volume_series(one_more).count() == 0
        assert quality.flat_volume_series(equal).count() == 1
    assert quality.extreme_volume_variation(_series(spark, ["1", "2", "3", str(9 * 10 ** 18)])).count() == 1


def test_a_volume_beyond_bigint_is_not_missing(spark):
    si = si_rows(spark, [{"fiscal_yr": "2023-2024", "org_id": 1, "service_id": str(i),
                          "num_applications_total": v} for i, v in enumerate(["1e1", "1" + "0" * 19, "9" * 40, "x"])])
    assert {r.raw_value for r in quality.services_without_applications(si).collect()} <= {"1e1", "x"}


def test_program_lists_per_service_key(spark):
    si = si_rows(spark, [{"fiscal_yr": "2023-2024", "org_id": 1, "service_id": "5",
                          "program_id": "B,A, C"},
                         {"fiscal_yr": "2023-2024", "org_id": 1, "service_id": "5",
                          "program_id": "Z"}])
    programs = spark.createDataFrame([(1, "A", "2021-2022"), (1, "B", "2024-2025")],
                                     "org_id bigint, program_id string, latest_valid_fy string")
    wrong = quality.program_wrong_owner(si, programs).collect()
    assert {r.mismatched_program_ids for r in wrong} == {" C<>Z"} and len(wrong) == 2
    old = quality.program_expired(si, programs).collect()
    assert {r.program_id_latest_valid_fy for r in old} == {"A: 2021-2022"}


def test_no_volume_stops_a_report(spark):
    """Impossible volumes count as the largest bigint, and so do sums beyond it."""
    largest = 2 ** 63 - 1
    base = {"fiscal_yr": "2023-2024", "org_id": 1, "service_scope": "EXTERN"}
    si = si_rows(spark, [dict(base, service_id="1", num_applications_total="1" + "0" * 19, num_phone_enquiries="5"),
                         dict(base, service_id="2", num_applications_total=" 1e40 ", num_applications_online="7"),
                         dict(base, service_id="3", num_applications_total="NaN")])
    ss = spark.createDataFrame([], "fiscal_yr string, org_id long, service_id string, target_met string")
    features = {r.service_id: r for r in indicators.service_features(si).collect()}
    assert [features[i].num_transactions_total for i in "123"] == [largest, largest, 0]
    uptake = indicators.high_volume_uptake(si).first()
    assert (uptake.hv_online_applications, uptake.hv_total_applications) == (7, largest)
    card = indicators.annual_scorecard(si, ss).first()
    assert (card.hv_service_count, card.hv_total_applications, card.hvte_services_count) == (2, largest, 2)
    assert {r.service_id for r in quality.services_without_applications(si).collect()} == {"3"}


def test_extremes_among_huge_volumes(spark):
    def series(volumes):
        last = [dict(fiscal_yr="2023-2024", org_id=1, service_id="1", num_applications_total=str(volumes[-1]))]
        return si_rows(spark, last + [dict(fiscal_yr=f"{2018 + i % 4}-{2019 + i % 4}", org_id=1, service_id="1",
                                           num_applications_total=str(v)) for i, v in enumerate(volumes[:-1])])
    assert quality.extreme_volume_variation(series([1] + [119 * 10 ** 16] * 8 + [92 * 10 ** 17])).count() == 1
    # Exactly twenty deviations from the mean are not extreme.
    assert quality.extreme_volume_variation(series([10 ** 17 - 1, 10 ** 17, 10 ** 17 + 1, 10 ** 17 + 20])).count() == 0
    assert quality.extreme_volume_variation(series([10 ** 17 - 1, 10 ** 17, 10 ** 17 + 1, 10 ** 17 + 21])).count() == 1
    # More rows than 38 digits hold the squares of.
    many = [1] * 40 + [4 * 10 ** 18] * 40
    assert quality.extreme_volume_variation(series([*many, 9 * 10 ** 18])).count() == 0
