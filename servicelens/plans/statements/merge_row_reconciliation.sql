-- merge_row_reconciliation: statement of the job's result over the harmonised tables.
SELECT r.source, r.source_rows, coalesce(m.merged_rows, 0) AS merged_rows,
  coalesce(m.merged_rows, 0) = r.source_rows AND r.source_rows > 1 AS passed
FROM (SELECT 'services' AS source, count(*) AS source_rows FROM services
      UNION ALL SELECT 'services_legacy', count(*) FROM services_legacy
      UNION ALL SELECT 'standards', count(*) FROM standards
      UNION ALL SELECT 'standards_legacy', count(*) FROM standards_legacy) r
LEFT JOIN (SELECT source, count(*) AS merged_rows FROM si_all_tagged GROUP BY source
           UNION ALL SELECT source, count(*) FROM ss_all_tagged GROUP BY source) m ON r.source = m.source
