-- full_refresh: rows of every published table; /*job*/ markers stand for that job's statement.
SELECT 'si_all' AS table_name, count(*) AS rows FROM (/*merge_services*/)
UNION ALL
SELECT 'ss_all' AS table_name, count(*) AS rows FROM (/*merge_standards*/)
UNION ALL
SELECT 'si' AS table_name, count(*) AS rows FROM (/*scope_services*/)
UNION ALL
SELECT 'ss' AS table_name, count(*) AS rows FROM (/*scope_standards*/)
UNION ALL
SELECT 'dept' AS table_name, count(*) AS rows FROM (/*department_list*/)
UNION ALL
SELECT 'ifoi' AS table_name, count(*) AS rows FROM (/*org_registry*/)
UNION ALL
SELECT 'org_var' AS table_name, count(*) AS rows FROM (/*org_variant_list*/)
UNION ALL
SELECT 'sid_list' AS table_name, count(*) AS rows FROM (/*service_directory*/)
UNION ALL
SELECT 'program_list' AS table_name, count(*) AS rows FROM (/*program_directory*/)
UNION ALL
SELECT 'drf' AS table_name, count(*) AS rows FROM (/*plan_actual_timeline*/)
UNION ALL
SELECT 'service_fte_spending' AS table_name, count(*) AS rows FROM (/*service_resources*/)
UNION ALL
SELECT 'si_vol' AS table_name, count(*) AS rows FROM (/*channel_volumes*/)
UNION ALL
SELECT 'si_oip' AS table_name, count(*) AS rows FROM (/*interaction_points*/)
UNION ALL
SELECT 'ss_tml_perf_vol' AS table_name, count(*) AS rows FROM (/*timeliness_volumes*/)
UNION ALL
SELECT 'si_reviews' AS table_name, count(*) AS rows FROM (/*review_recency*/)
UNION ALL
SELECT 'maf_all' AS table_name, count(*) AS rows FROM (/*org_scorecard*/)
UNION ALL
SELECT 'drr_all' AS table_name, count(*) AS rows FROM (/*annual_scorecard*/)
UNION ALL
SELECT 'dp_metrics' AS table_name, count(*) AS rows FROM (/*metric_pack*/)
UNION ALL
SELECT 'dp_services_rank' AS table_name, count(*) AS rows FROM (/*top_services*/)
UNION ALL
SELECT 'ib_all' AS table_name, count(*) AS rows FROM (/*org_reconciliation*/)
UNION ALL
SELECT 'oecd_digital_gov_survey' AS table_name, count(*) AS rows FROM (/*channel_availability*/)
UNION ALL
SELECT 'si_qa' AS table_name, count(*) AS rows FROM (/*service_quality_flags*/)
UNION ALL
SELECT 'ss_qa' AS table_name, count(*) AS rows FROM (/*standard_quality_flags*/)
UNION ALL
SELECT 'si_qa_report' AS table_name, count(*) AS rows FROM (/*service_issue_report*/)
UNION ALL
SELECT 'ss_qa_report' AS table_name, count(*) AS rows FROM (/*standard_issue_report*/)
