-- uri_audit: statement of the job's result over the harmonised tables.
, cells AS (SELECT 'service_uri_en' AS col, coalesce(service_uri_en, '') AS uri FROM si_all UNION ALL SELECT 'service_uri_fr' AS col, coalesce(service_uri_fr, '') AS uri FROM si_all UNION ALL SELECT 'standards_targets_uri_en' AS col, coalesce(standards_targets_uri_en, '') AS uri FROM ss_all UNION ALL SELECT 'standards_targets_uri_fr' AS col, coalesce(standards_targets_uri_fr, '') AS uri FROM ss_all UNION ALL SELECT 'performance_results_uri_en' AS col, coalesce(performance_results_uri_en, '') AS uri FROM ss_all UNION ALL SELECT 'performance_results_uri_fr' AS col, coalesce(performance_results_uri_fr, '') AS uri FROM ss_all)
SELECT uri, bool_or(col = 'service_uri_en') AS qa_service_uri_en_is_problem, bool_or(col = 'service_uri_fr') AS qa_service_uri_fr_is_problem, bool_or(col = 'standards_targets_uri_en') AS qa_standards_targets_uri_en_is_problem, bool_or(col = 'standards_targets_uri_fr') AS qa_standards_targets_uri_fr_is_problem, bool_or(col = 'performance_results_uri_en') AS qa_performance_results_uri_en_is_problem, bool_or(col = 'performance_results_uri_fr') AS qa_performance_results_uri_fr_is_problem
FROM cells WHERE (regexp_replace(uri, '^\s+|\s+$', '', 'g') = '' OR (length(regexp_replace(uri, '^\s+|\s+$', '', 'g')) - length(replace(regexp_replace(uri, '^\s+|\s+$', '', 'g'), 'http://', ''))) / 7 >= 2 OR (length(regexp_replace(uri, '^\s+|\s+$', '', 'g')) - length(replace(regexp_replace(uri, '^\s+|\s+$', '', 'g'), 'https://', ''))) / 8 >= 2 OR NOT (starts_with(regexp_replace(uri, '^\s+|\s+$', '', 'g'), 'http://') OR starts_with(regexp_replace(uri, '^\s+|\s+$', '', 'g'), 'https://')) OR regexp_matches(regexp_replace(uri, '^\s+|\s+$', '', 'g'), '[^A-Za-z0-9._~:/?#@!$&''()*+,;=%-]')) GROUP BY uri
