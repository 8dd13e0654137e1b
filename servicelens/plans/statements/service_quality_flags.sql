-- service_quality_flags: statement of the job's result over the harmonised tables.
, inv_rows AS (
  SELECT CASE WHEN regexp_matches(source_file, 'cp-pc-[0-9]{4}-')
              THEN '20' || regexp_extract(source_file, 'cp-pc-([0-9]{2})([0-9]{2})-', 1) || '-20' ||
                   regexp_extract(source_file, 'cp-pc-([0-9]{2})([0-9]{2})-', 2) END AS fiscal_yr,
    CASE WHEN regexp_matches(source_file, '-eng[.]csv$') THEN 'en'
         WHEN regexp_matches(source_file, '-fra[.]csv$') THEN 'fr' END AS lang,
    coalesce(program_code, core_responsibility_code) AS program_id,
    coalesce(program_name, core_responsibility_name) AS program_name, a.org_id
  FROM program_inventory p JOIN org_aliases a ON p.entity_dept_name = a.org_name_variant
),
inv_en AS (SELECT fiscal_yr, org_id, program_id, program_name AS program_en FROM inv_rows WHERE lang = 'en'),
inv_fr AS (SELECT fiscal_yr, org_id, program_id, program_name AS program_fr FROM inv_rows WHERE lang = 'fr'),
inv_both AS (
  SELECT coalesce(e.fiscal_yr, f.fiscal_yr) AS fiscal_yr, coalesce(e.org_id, f.org_id) AS org_id,
    coalesce(e.program_id, f.program_id) AS program_id, program_en, program_fr
  FROM inv_en e FULL JOIN inv_fr f
    ON e.fiscal_yr = f.fiscal_yr AND e.org_id = f.org_id AND e.program_id = f.program_id
),
programs AS (
  SELECT org_id, program_id, fiscal_yr AS latest_valid_fy, program_en, program_fr FROM (
    SELECT *, row_number() OVER (PARTITION BY org_id, program_id ORDER BY fiscal_yr DESC NULLS LAST,
      program_en ASC NULLS LAST, program_fr ASC NULLS LAST) AS rn FROM inv_both) WHERE rn = 1
), items AS (
  SELECT fiscal_yr, service_id, org_id, unnest(string_split(program_id, ',')) AS item FROM si_all
  WHERE fiscal_yr IS NOT NULL AND service_id IS NOT NULL AND org_id IS NOT NULL AND program_id IS NOT NULL
),
mism AS (
  SELECT fiscal_yr, service_id, org_id, array_to_string(list_sort(list(item)), '<>') AS mismatched_program_ids
  FROM items i WHERE NOT EXISTS (SELECT 1 FROM programs p WHERE p.program_id = i.item AND p.org_id = i.org_id)
  GROUP BY fiscal_yr, service_id, org_id
),
old AS (
  SELECT i.fiscal_yr, i.service_id, i.org_id,
    array_to_string(list_sort(list(i.item || ': ' || p.latest_valid_fy)), '<>') AS program_id_latest_valid_fy
  FROM items i JOIN programs p ON p.program_id = i.item AND p.org_id = i.org_id
  WHERE TRY_CAST(split_part(p.latest_valid_fy, '-', -1) AS INTEGER) < TRY_CAST(split_part(i.fiscal_yr, '-', -1) AS INTEGER)
  GROUP BY i.fiscal_yr, i.service_id, i.org_id
),
vrows AS (
  SELECT org_id, service_id, fiscal_yr, coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) AS v FROM si_all
  WHERE org_id IS NOT NULL AND service_id IS NOT NULL
),
vlatest AS (SELECT org_id, service_id, max(fiscal_yr) AS latest FROM vrows GROUP BY org_id, service_id),
vkept AS (SELECT r.*, l.latest FROM vrows r JOIN vlatest l USING (org_id, service_id) WHERE r.v > 0),
stats AS (
  SELECT org_id, service_id, count(DISTINCT fiscal_yr) AS years,
    CAST(count(*) FILTER (WHERE fiscal_yr < latest) AS HUGEINT) AS n,
    CAST(sum(v) FILTER (WHERE fiscal_yr < latest) AS HUGEINT) AS s,
    CAST(sum(CAST(v AS HUGEINT) * v) FILTER (WHERE fiscal_yr < latest) AS HUGEINT) AS q
  FROM vkept GROUP BY org_id, service_id HAVING count(DISTINCT fiscal_yr) >= 4
),
hist AS (
  SELECT org_id, service_id,
    array_to_string(list_sort(list('(' || fiscal_yr || ': ' || CAST(v AS VARCHAR) || ')')), ', ') AS history
  FROM vrows GROUP BY org_id, service_id
),
flagged AS (
  SELECT k.org_id, k.service_id, k.fiscal_yr, bool_or((k.n * k.v - st.s) * (k.n * k.v - st.s) * (k.n - 1) > 400 * k.n * (k.n * st.q - st.s * st.s)) AS extreme, bool_or((k.n * st.q - st.s * st.s) = 0 AND k.n * k.v = st.s) AS flat
  FROM (SELECT vk.*, st.n FROM vkept vk JOIN stats st USING (org_id, service_id)) k
  JOIN stats st USING (org_id, service_id) WHERE k.fiscal_yr = k.latest
  GROUP BY k.org_id, k.service_id, k.fiscal_yr
),
vol_ss AS (SELECT fiscal_yr, service_id, CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS total_volume_ss FROM ss_all GROUP BY 1, 2)
SELECT s.fiscal_yr, s.org_id, s.service_id, s.fy_org_id_service_id,
  NOT EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id) AS qa_unregistered_sid,
  EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id)
    AND (NOT EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id AND r.org_id = s.org_id)
         OR EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id AND r.org_id = s.org_id
                    AND r.date_transferred <= make_date(TRY_CAST(split_part(s.fiscal_yr, '-', -1) AS INTEGER), 3, 31))) AS qa_reused_id,
  coalesce((CASE WHEN TRY_CAST(split_part(s.fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(s.fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) >= current_date, false) AS qa_si_fiscal_yr_out_of_scope,
  coalesce((contains(s.client_feedback_channel, 'ONL') AND (s.os_issue_resolution_feedback IS NULL OR s.os_issue_resolution_feedback = 'N'))
    OR (s.client_feedback_channel IS NOT NULL AND NOT contains(s.client_feedback_channel, 'ONL') AND s.os_issue_resolution_feedback = 'Y'), false)
    AS qa_client_feedback_contradiction,
  coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) = 0 AND coalesce(v.total_volume_ss > 0, false) AS qa_ss_vol_without_si_vol,
  coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) = 0 AS qa_no_si_app_volume,
  coalesce(contains(s.client_target_groups, 'ECONOM') AND s.cra_bn_identifier_usage = 'NA', false) AS qa_use_of_cra_bn_applicable,
  m.mismatched_program_ids IS NOT NULL AS qa_program_id_wrong_org,
  o.program_id_latest_valid_fy IS NOT NULL AS qa_program_id_old,
  coalesce(f.extreme AND coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) > 0, false) AS qa_extreme_volume_variation,
  coalesce(f.flat AND coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) > 0, false) AS qa_no_volume_variation,
  (CASE WHEN TRY_CAST(split_part(s.fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(s.fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) AS fiscal_yr_end_date,
  m.mismatched_program_ids, o.program_id_latest_valid_fy,
  CASE WHEN coalesce((f.extreme OR f.flat) AND coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) > 0, false) THEN h.history END AS fy_num_applications_total
FROM si_all s
LEFT JOIN vol_ss v ON v.fiscal_yr = s.fiscal_yr AND v.service_id = s.service_id
LEFT JOIN mism m ON m.fiscal_yr = s.fiscal_yr AND m.service_id = s.service_id AND m.org_id = s.org_id
LEFT JOIN old o ON o.fiscal_yr = s.fiscal_yr AND o.service_id = s.service_id AND o.org_id = s.org_id
LEFT JOIN flagged f ON f.org_id = s.org_id AND f.service_id = s.service_id AND f.fiscal_yr = s.fiscal_yr
LEFT JOIN hist h ON h.org_id = s.org_id AND h.service_id = s.service_id
