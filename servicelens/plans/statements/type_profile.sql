-- type_profile: statement of the job's result over the harmonised tables.
, si_text AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM si),
ss_text AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ss)
SELECT 'si.csv' AS file_name, fields,
    CASE WHEN count(v) = 0 THEN 'string'
         WHEN bool_and(v IS NULL OR regexp_full_match(v, ' *[-+]?[0-9]+ *')) THEN 'int'
         WHEN bool_and(v IS NULL OR TRY_CAST(v AS DOUBLE) IS NOT NULL) THEN 'float'
         WHEN bool_and(v IS NULL OR v IN ('True', 'False')) THEN 'bool'
         ELSE 'string' END AS datatype
  FROM si_text UNPIVOT INCLUDE NULLS (v FOR fields IN (COLUMNS(*)))
  GROUP BY fields
UNION ALL
SELECT 'ss.csv' AS file_name, fields,
    CASE WHEN count(v) = 0 THEN 'string'
         WHEN bool_and(v IS NULL OR regexp_full_match(v, ' *[-+]?[0-9]+ *')) THEN 'int'
         WHEN bool_and(v IS NULL OR TRY_CAST(v AS DOUBLE) IS NOT NULL) THEN 'float'
         WHEN bool_and(v IS NULL OR v IN ('True', 'False')) THEN 'bool'
         ELSE 'string' END AS datatype
  FROM ss_text UNPIVOT INCLUDE NULLS (v FOR fields IN (COLUMNS(*)))
  GROUP BY fields
