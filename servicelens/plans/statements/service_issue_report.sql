-- service_issue_report: statement of the job's result over the harmonised tables.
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
vol_ss AS (SELECT fiscal_yr, service_id, CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS total_volume_ss FROM ss_all GROUP BY 1, 2),
flags AS (SELECT s.fiscal_yr, s.org_id, s.service_id, s.fy_org_id_service_id, s.department_en, s.department_fr, s.service_name_en, s.service_name_fr, coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) AS apps, coalesce(v.total_volume_ss, 0) AS total_volume_ss,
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
LEFT JOIN hist h ON h.org_id = s.org_id AND h.service_id = s.service_id),
catalogue (issue, severity_en, severity_fr, description_en, action_en, description_fr, action_fr) AS (
  VALUES
    ('qa_unregistered_sid', '0-Error', '0-Erreur', 'The service id is not in the service id registry.', 'Check the id for typing errors and use the id assigned to your organisation.', 'L''identifiant de service ne figure pas au registre des identifiants.', 'Vérifier l''identifiant et utiliser celui attribué à votre organisation.'),
    ('qa_reused_id', '0-Error', '0-Erreur', 'The service id is registered to another organisation, or was transferred away before the year ended.', 'Report this service under an id that your organisation holds for the whole year.', 'L''identifiant de service appartient à une autre organisation ou a été transféré avant la fin de l''exercice.', 'Déclarer ce service sous un identifiant que votre organisation détient pour tout l''exercice.'),
    ('qa_si_fiscal_yr_out_of_scope', '0-Error', '0-Erreur', 'The fiscal year has not ended yet, so it cannot be reported.', 'Correct the year if it is mistyped; otherwise report once the year is over.', 'L''exercice n''est pas encore terminé et ne peut pas être déclaré.', 'Corriger l''exercice s''il est mal saisi; sinon, déclarer une fois l''exercice terminé.'),
    ('qa_client_feedback_contradiction', '2-Suggestion', '2-Suggestion', 'The feedback channels and the online feedback interaction point disagree.', 'Make the online feedback point and the list of feedback channels consistent.', 'Les modes de rétroaction et le point d''interaction en ligne pour la rétroaction se contredisent.', 'Rendre cohérents le point de rétroaction en ligne et la liste des modes de rétroaction.'),
    ('qa_ss_vol_without_si_vol', '2-Suggestion', '2-Suggestion', 'The service standards report volumes but the service reports no applications.', 'Report the service''s application volume by channel.', 'Les normes de service déclarent des volumes, mais le service ne déclare aucune demande.', 'Déclarer le volume de demandes du service par mode de prestation.'),
    ('qa_no_si_app_volume', '2-Suggestion', '2-Suggestion', 'The service reports no application volume.', 'Choose a measure of demand for the service and report it as applications.', 'Le service ne déclare aucun volume de demandes.', 'Choisir une mesure de la demande pour le service et la déclarer comme demandes.'),
    ('qa_use_of_cra_bn_applicable', '2-Suggestion', '2-Suggestion', 'The service targets businesses but reports the business number as not applicable.', 'State whether the service uses the business number.', 'Le service vise les entreprises, mais déclare le numéro d''entreprise non applicable.', 'Indiquer si le service utilise le numéro d''entreprise.'),
    ('qa_program_id_wrong_org', '0-Error', '0-Erreur', 'Some program ids of the service do not belong to the organisation.', 'Keep only program ids from the organisation''s program inventory.', 'Certains codes de programme du service n''appartiennent pas à l''organisation.', 'Ne garder que les codes du répertoire des programmes de l''organisation.'),
    ('qa_program_id_old', '1-Warning', '1-Avertissement', 'Some program ids of the service were retired before the reported year.', 'Replace retired program ids with those valid for the year.', 'Certains codes de programme du service ont été retirés avant l''exercice déclaré.', 'Remplacer les codes retirés par ceux valides pour l''exercice.'),
    ('qa_extreme_volume_variation', '2-Suggestion', '2-Suggestion', 'The latest application volume is far outside the service''s earlier years.', 'Review the reported application volumes.', 'Le dernier volume de demandes s''écarte fortement des exercices précédents.', 'Revoir les volumes de demandes déclarés.'),
    ('qa_no_volume_variation', '2-Suggestion', '2-Suggestion', 'The service reports the same application volume every year for at least four years.', 'Review the reported application volumes.', 'Le service déclare le même volume de demandes chaque année depuis au moins quatre ans.', 'Revoir les volumes de demandes déclarés.'),
    ('qa_ss_fiscal_yr_out_of_scope', '0-Error', '0-Erreur', 'The fiscal year has not ended yet, so it cannot be reported.', 'Correct the year if it is mistyped; otherwise report once the year is over.', 'L''exercice n''est pas encore terminé et ne peut pas être déclaré.', 'Corriger l''exercice s''il est mal saisi; sinon, déclarer une fois l''exercice terminé.'),
    ('qa_performance_over_100', '0-Error', '0-Erreur', 'The volume meeting the target is larger than the total volume.', 'Correct the total volume and the volume meeting the target.', 'Le volume respectant la cible dépasse le volume total.', 'Corriger le volume total et le volume respectant la cible.'),
    ('qa_no_ss_volume', '1-Warning', '1-Avertissement', 'The service standard reports no volume.', 'Report the volumes the standard''s performance is measured on.', 'La norme de service ne déclare aucun volume.', 'Déclarer les volumes sur lesquels le rendement de la norme est mesuré.')
),
issues AS (SELECT *, 'qa_unregistered_sid' AS issue FROM flags WHERE qa_unregistered_sid
  UNION ALL SELECT *, 'qa_reused_id' AS issue FROM flags WHERE qa_reused_id
  UNION ALL SELECT *, 'qa_si_fiscal_yr_out_of_scope' AS issue FROM flags WHERE qa_si_fiscal_yr_out_of_scope
  UNION ALL SELECT *, 'qa_client_feedback_contradiction' AS issue FROM flags WHERE qa_client_feedback_contradiction
  UNION ALL SELECT *, 'qa_ss_vol_without_si_vol' AS issue FROM flags WHERE qa_ss_vol_without_si_vol
  UNION ALL SELECT *, 'qa_no_si_app_volume' AS issue FROM flags WHERE qa_no_si_app_volume
  UNION ALL SELECT *, 'qa_use_of_cra_bn_applicable' AS issue FROM flags WHERE qa_use_of_cra_bn_applicable
  UNION ALL SELECT *, 'qa_program_id_wrong_org' AS issue FROM flags WHERE qa_program_id_wrong_org
  UNION ALL SELECT *, 'qa_program_id_old' AS issue FROM flags WHERE qa_program_id_old
  UNION ALL SELECT *, 'qa_extreme_volume_variation' AS issue FROM flags WHERE qa_extreme_volume_variation
  UNION ALL SELECT *, 'qa_no_volume_variation' AS issue FROM flags WHERE qa_no_volume_variation)
SELECT i.fiscal_yr, i.org_id, i.service_id, i.department_en, i.department_fr, i.service_name_en, i.service_name_fr,
  i.issue, c.severity_en, c.severity_fr, c.description_en, c.description_fr, c.action_en, c.action_fr,
  CASE i.issue WHEN 'qa_unregistered_sid' THEN i.service_id
    WHEN 'qa_si_fiscal_yr_out_of_scope' THEN i.fiscal_yr
    WHEN 'qa_ss_vol_without_si_vol' THEN 'service applications: ' || CAST(i.apps AS VARCHAR) || ', standard volumes: ' || CAST(i.total_volume_ss AS VARCHAR)
    WHEN 'qa_program_id_wrong_org' THEN i.mismatched_program_ids
    WHEN 'qa_program_id_old' THEN i.program_id_latest_valid_fy
    WHEN 'qa_extreme_volume_variation' THEN i.fy_num_applications_total
    WHEN 'qa_no_volume_variation' THEN i.fy_num_applications_total END AS context
FROM issues i JOIN catalogue c ON c.issue = i.issue
WHERE i.fiscal_yr IN ('2023-2024', '2024-2025')
