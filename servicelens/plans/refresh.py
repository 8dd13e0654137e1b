"""The scheduled run and the snapshot replay.

The harmonised and in-scope tables are written once and every other table
is built from the written copies, so each is computed a single time and a
lost executor recomputes only from stored files. Each run writes to a folder
of its own and publishes its tables there as semicolon-separated files stamped
with the run time. The manifest that names the run is written last, so the
latest manifest always lists complete tables, also after a run that stopped.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.inputs import Inputs
from ..sources.published import publish_table, publish_path, footer_text
from ..sources.tables import save_table
from . import diff, dimensions, finance, harmonize, indicators, quality

# Order in which the issue reports are published.
PUBLISH_ORDERS = {
    "si_qa_report": ("org_id", "severity_en", "service_id"),
    "ss_qa_report": ("org_id", "severity_en", "service_id", "service_standard_id"),
}

# Tables written first; every other table is built from their written copies.
CORE_TABLES = ("si_all", "ss_all", "si", "ss")

# Tables of a full run, in publishing order.
FULL_RUN_TABLES = (
    "si_all", "ss_all", "si", "ss", "dept", "ifoi", "org_var", "sid_list", "program_list",
    "drf", "service_fte_spending", "si_vol", "si_oip", "ss_tml_perf_vol", "si_reviews",
    "maf_all", "drr_all", "dp_metrics", "dp_services_rank", "ib_all",
    "oecd_digital_gov_survey", "si_qa", "ss_qa", "si_qa_report", "ss_qa_report",
)

# Scores of an organisation's scorecard.
SCORES = ("maf1_score", "maf2_score", "maf5_score", "maf6_score", "maf8_score")

# Tables rebuilt from a dated snapshot.
SNAPSHOT_TABLES = (
    "si_all", "ss_all", "si", "ss", "sid_list", "drf", "service_fte_spending", "si_vol",
    "si_oip", "ss_tml_perf_vol", "si_reviews", "maf_all", "drr_all", "dp_metrics",
    "dp_services_rank", "ib_all", "oecd_digital_gov_survey",
)


def _harmonised(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Plans of ``si_all`` and ``ss_all``."""
    shared = inputs["org_aliases"], inputs["org_profiles"]
    return (harmonize.merge_services(inputs["services"], inputs["services_legacy"], inputs["service_programs"], *shared),
            harmonize.merge_standards(inputs["standards"], inputs["standards_legacy"], *shared))


def core_tables(inputs: Inputs, folder: str) -> dict:
    """Write ``si_all``, ``ss_all``, ``si`` and ``ss`` under ``folder`` and
    return the written copies (the two harmonised tables are written side
    by side, then the in-scope tables from them)."""
    from concurrent.futures import ThreadPoolExecutor
    si_all_plan, ss_all_plan = _harmonised(inputs)
    with ThreadPoolExecutor(max_workers=2) as pool:
        si_all, ss_all = pool.map(lambda item: save_table(item[1], item[0], folder),
                                  [("si_all", si_all_plan), ("ss_all", ss_all_plan)])
    si = save_table(harmonize.scope_services(si_all), "si", folder)
    ss = save_table(harmonize.scope_standards(ss_all, si), "ss", folder)
    return {"si_all": si_all, "ss_all": ss_all, "si": si, "ss": ss}


def in_scope_tables(inputs: Inputs, folder: str) -> dict:
    """Write ``si`` and ``ss`` alone under ``folder`` and return the written
    copies, for a reader that needs no out-of-scope rows."""
    si_all, ss_all = _harmonised(inputs)
    si = save_table(harmonize.scope_services(si_all), "si", folder)
    return {"si": si, "ss": save_table(harmonize.scope_standards(ss_all, si), "ss", folder)}


def table_plans(inputs: Inputs, core: dict, as_of: _dt.date, years: Sequence[str],
                names: Sequence[str], folder: str) -> dict:
    """Lazy plans of the requested tables over the written core tables."""
    si_all, ss_all, si, ss = core["si_all"], core["ss_all"], core["si"], core["ss"]
    programs = dimensions.program_directory(inputs["program_inventory"], inputs["org_aliases"])
    drf = finance.plan_actual_timeline(inputs["program_finance"], si)
    builders = {
        "dept": lambda: dimensions.department_names(inputs["org_profiles"]),
        "ifoi": lambda: dimensions.org_registry(inputs["org_profiles"]),
        "org_var": lambda: dimensions.org_variants(inputs["org_aliases"]),
        "sid_list": lambda: dimensions.service_directory(si_all),
        "program_list": lambda: programs,
        "drf": lambda: drf,
        "service_fte_spending": lambda: finance.service_resources(si, drf),
        "si_vol": lambda: indicators.channel_volumes(si),
        "si_oip": lambda: indicators.interaction_points(si),
        "ss_tml_perf_vol": lambda: indicators.timeliness_volumes(ss),
        "si_reviews": lambda: indicators.review_recency(si),
        "maf_all": lambda: indicators.org_scorecard(si, ss),
        "drr_all": lambda: indicators.annual_scorecard(si, ss),
        "dp_metrics": lambda: indicators.metric_pack(si, ss),
        "dp_services_rank": lambda: indicators.top_services(si),
        "ib_all": lambda: indicators.org_reconciliation(si, ss),
        "oecd_digital_gov_survey": lambda: indicators.channel_availability(si),
        "si_qa": lambda: quality.service_quality_flags(
            si_all, ss_all, inputs["service_registry"], programs, as_of, full=True),
        "ss_qa": lambda: quality.standard_quality_flags(ss_all, as_of, full=True),
    }
    out = {name: core[name] for name in names if name in core}
    for name in names:
        if name in builders:
            out[name] = builders[name]()
    if "si_qa_report" in names or "ss_qa_report" in names:
        # The reports read the flag tables once those are written (see
        # ``write_and_publish``), so they are built from the written copies.
        for flags in ("si_qa", "ss_qa"):
            out.setdefault(flags, builders[flags]())
        out["si_qa_report"] = lambda written: quality.service_issue_report(written["si_qa"], years)
        out["ss_qa_report"] = lambda written: quality.standard_issue_report(written["ss_qa"], years)
    return {name: out[name] for name in names}


# Tables other tables are built from; they are also kept as Parquet.
FEEDING_TABLES = ("si_qa", "ss_qa")


def write_and_publish(spark: SparkSession, tables: dict, folder: str, publish_root: str,
                      run_time: _dt.datetime, snapshot: str | None = None,
                      parallel_jobs: int = 8) -> DataFrame:
    """Publish every table (replacing the previous run's files), and write
    the manifest last. Returns the manifest (table_name, rows).

    Tables are independent, so up to ``parallel_jobs`` are published at once
    from driver threads; Spark schedules their jobs side by side. A table
    given as a function is built, in a second round, from the written copies
    of the tables it reads (the issue reports read the flag tables). Row
    counts are observed while publishing, not counted by another pass.
    """
    from concurrent.futures import ThreadPoolExecutor
    footer = footer_text(run_time, snapshot)
    written: dict = {}

    def publish(name: str, df: DataFrame) -> tuple:
        if name in FEEDING_TABLES:
            df = written[name] = save_table(df, name, folder)
        rows = publish_table(df, publish_path(publish_root, name, snapshot), footer,
                             PUBLISH_ORDERS.get(name, ()))
        return name, rows

    first = {n: df for n, df in tables.items() if not callable(df)}
    later = {n: build for n, build in tables.items() if callable(build)}
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = dict(pool.map(lambda item: publish(*item), list(first.items())))
        counts.update(pool.map(lambda item: publish(item[0], item[1](written)), list(later.items())))
    manifest = spark.createDataFrame([(n, counts[n], publish_path(publish_root, n, snapshot)) for n in tables],
                                     "table_name string, rows bigint, path string") \
        .withColumn("published_at", F.lit(footer))
    return save_table(manifest, "_manifest", folder).select("table_name", "rows")


def new_run(base: str) -> str:
    """A folder for one run; names sort by start time."""
    started = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/runs/{started}-{uuid.uuid4().hex[:6]}"


def latest_manifest(spark: SparkSession, base: str) -> DataFrame | None:
    """The manifest of the last complete run below ``base``, or None."""
    pattern = f"{base.rstrip('/')}/runs/*/tables/_manifest/_SUCCESS"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
    if not found:
        return None
    return spark.read.parquet(str(max(str(f.getPath().getParent()) for f in found)))


def full_refresh(inputs: Inputs, base: str, as_of: _dt.date,
                 years: Sequence[str], run_time: _dt.datetime) -> DataFrame:
    """Harmonise, scope, build every dimension, indicator and quality table,
    write and publish them all below ``base``; returns the manifest."""
    run = new_run(base)
    core = core_tables(inputs, f"{run}/tables")
    tables = table_plans(inputs, core, as_of, years, FULL_RUN_TABLES, f"{run}/tables")
    return write_and_publish(inputs.spark, tables, f"{run}/tables", f"{run}/published", run_time)


def frozen_inputs(inputs: Inputs, snapshot_date: str) -> Inputs:
    """``inputs`` with the reports and program finance frozen on that date."""
    def rows(name: str) -> DataFrame:
        return inputs[name].where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")).drop("snapshot_date")
    return inputs.with_overrides(
        f"snapshot {snapshot_date}", services=rows("services_snapshot"), standards=rows("standards_snapshot"),
        program_finance=rows("program_finance_snapshot"))


def frozen_tables(inputs: Inputs, dates: Sequence[str], folder: str) -> dict:
    """``si_all``, ``ss_all``, ``si`` and ``ss`` as they were on each of
    ``dates``, told apart by ``snapshot_date``. All dates are harmonised in one
    pass and stored by date, so a reader of one date opens only its files."""
    days = "array(" + ", ".join(f"DATE'{d}'" for d in dates) + ")"
    by = ["snapshot_date"]
    frozen = {name: inputs[f"{name}_snapshot"].where(f"array_contains({days}, snapshot_date)")
              for name in ("services", "standards")}
    # Legacy reports are closed: each date sees the same ones.
    legacy = {name: inputs[f"{name}_legacy"].withColumn("snapshot_date", F.explode(F.expr(days))) for name in frozen}
    shared = inputs["org_aliases"], inputs["org_profiles"]

    def saved(df: DataFrame, name: str) -> DataFrame:
        return save_table(df, name, folder, by)

    si_all = saved(harmonize.merge_services(frozen["services"], legacy["services"], inputs["service_programs"],
                                            *shared, keep=by), "si_all")
    ss_all = saved(harmonize.merge_standards(frozen["standards"], legacy["standards"], *shared, keep=by), "ss_all")
    si = saved(harmonize.scope_services(si_all), "si")
    return {"si_all": si_all, "ss_all": ss_all, "si": si, "ss": saved(harmonize.scope_standards(ss_all, si, by), "ss")}


@dataclass
class Replay:
    """What a replay of snapshots left: per date the manifest of its published
    tables, and the scorecards of all dates and of the live reports."""
    manifests: dict[str, DataFrame]
    scorecards: DataFrame
    live_scorecard: DataFrame


def replay_snapshots(inputs: Inputs, dates: Sequence[str], base: str, run_time: _dt.datetime) -> Replay:
    """Rebuild the harmonised tables, directory, timeline, resources and every
    indicator from what was frozen on each of ``dates`` (with live dimensions),
    compare services and standards with the live ones, and publish all of it
    under that date. Live tables are written once for all dates."""
    run = new_run(f"{base.rstrip('/')}/snapshots")
    frozen, live = frozen_tables(inputs, dates, f"{run}/tables"), in_scope_tables(inputs, f"{run}/live")
    scorecards = save_table(indicators.org_scorecard(frozen["si"], frozen["ss"], ["snapshot_date"]), "maf_all",
                            f"{run}/tables")
    manifests = {}
    for date in dates:
        def then(df: DataFrame) -> DataFrame:
            return df.where(F.col("snapshot_date") == F.lit(date).cast("date")).drop("snapshot_date")
        core = {name: then(df) for name, df in frozen.items()}
        tables = table_plans(frozen_inputs(inputs, date), core, run_time.date(), (), SNAPSHOT_TABLES, run)
        tables["maf_all"] = then(scorecards)
        for name, table, key in (("si_comparison", "si", "fy_org_id_service_id"),
                                 ("ss_comparison", "ss", "fy_org_id_service_id_std_id")):
            # Stored first: an ordered table is read twice, once to find its ranges.
            found = diff.compare_versions(core[table], live[table], key, date, "live", stored=lambda rows: save_table(
                rows, f"{name}_rows", f"{run}/compared/{date}"))
            tables[name] = save_table(found, name, f"{run}/compared/{date}").orderBy(
                diff.section_order(), F.col("key").asc_nulls_last(), "field")
        manifests[date] = write_and_publish(inputs.spark, tables, f"{run}/manifests/{date}", f"{run}/published",
                                            run_time, date)
    return Replay(manifests, scorecards, indicators.org_scorecard(live["si"], live["ss"]))


def restated_scores(scorecards: DataFrame, live: DataFrame) -> DataFrame:
    """Scores that differ between the scorecards of snapshots and the live one.

    One row per ``snapshot_date``, organisation, year and measure whose values
    are more than 0.000001 apart or of which one is null; an organisation that
    a scorecard lacks counts as null there. Years that a snapshot does not
    cover are not compared with it.
    """
    keys = ["snapshot_date", *indicators.ORG_YEAR]
    covered = scorecards.select("snapshot_date", "fiscal_yr").distinct()
    now = live.join(covered, "fiscal_yr").selectExpr(*keys, *(f"{m} AS live_{m}" for m in SCORES))
    pairs = ", ".join(f"struct('{m}' AS measure, {m} AS snapshot_value, live_{m} AS live_value)" for m in SCORES)
    return (scorecards.select(*keys, *SCORES).join(now, keys, "full").selectExpr(*keys, f"inline(array({pairs}))")
            .where("abs(snapshot_value - live_value) > 0.000001 OR (snapshot_value IS NULL) <> (live_value IS NULL)"))
