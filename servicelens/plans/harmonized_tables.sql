-- Harmonised and in-scope service and standard tables (si_all, ss_all, si,
-- ss) as DuckDB common table expressions over the raw input tables. Query
-- statements append their own SELECT to this prefix.
WITH dept AS (
  SELECT org_id,
    max(CASE WHEN lang = 'en' THEN coalesce(applied_title, legal_title) END) AS department_en,
    max(CASE WHEN lang = 'fr' THEN coalesce(applied_title, legal_title) END) AS department_fr
  FROM org_profiles WHERE org_id IS NOT NULL GROUP BY org_id
),
legacy_programs AS (
  SELECT fiscal_yr, service_id, array_to_string(list_sort(list(program_id)), ',') AS program_id
  FROM service_programs WHERE program_id IS NOT NULL GROUP BY fiscal_yr, service_id
),
stacked_services AS (
  SELECT owner_org AS org_name, 'services' AS source,
    "fiscal_yr",
    "service_id",
    "service_name_en",
    "service_name_fr",
    "service_description_en",
    "service_description_fr",
    "service_type",
    "service_recipient_type",
    "service_scope",
    "client_target_groups",
    "program_id",
    "program_name_en",
    "program_name_fr",
    "client_feedback_channel",
    "service_fee",
    "automated_decision_system",
    "automated_decision_system_description_en",
    "automated_decision_system_description_fr",
    "os_account_registration",
    "os_authentication",
    "os_application",
    "os_decision",
    "os_issuance",
    "os_issue_resolution_feedback",
    "os_comments_client_interaction_en",
    "os_comments_client_interaction_fr",
    "last_service_review",
    "last_service_improvement",
    "sin_usage",
    "cra_bn_identifier_usage",
    "num_phone_enquiries",
    "num_website_visits",
    "num_applications_by_phone",
    "num_applications_online",
    "num_applications_in_person",
    "num_applications_by_mail",
    "num_applications_by_email",
    "num_applications_by_fax",
    "num_applications_by_other",
    "num_applications_total",
    "service_uri_en",
    "service_uri_fr",
    "special_remarks_en",
    "special_remarks_fr",
    NULL::VARCHAR AS "last_GBA",
    NULL::VARCHAR AS "ident_platform",
    NULL::VARCHAR AS "ident_platform_comments",
    NULL::VARCHAR AS "how_has_the_service_been_assessed_for_accessibility"
  FROM services
  UNION ALL
  SELECT l.department_name_en AS org_name, 'services_legacy' AS source,
    l."fiscal_yr",
    l."service_id",
    l."service_name_en",
    l."service_name_fr",
    l."service_description_en",
    l."service_description_fr",
    l."service_type",
    l."service_recipient_type",
    l."service_scope",
    l."client_target_groups",
    p.program_id AS "program_id",
    l."program_name_en",
    l."program_name_fr",
    l."client_feedback" AS "client_feedback_channel",
    l."service_fee",
    NULL::VARCHAR AS "automated_decision_system",
    NULL::VARCHAR AS "automated_decision_system_description_en",
    NULL::VARCHAR AS "automated_decision_system_description_fr",
    l."e_registration" AS "os_account_registration",
    l."e_authentication" AS "os_authentication",
    l."e_application" AS "os_application",
    l."e_decision" AS "os_decision",
    l."e_issuance" AS "os_issuance",
    l."e_feedback" AS "os_issue_resolution_feedback",
    l."online_comments_en" AS "os_comments_client_interaction_en",
    l."online_comments_fr" AS "os_comments_client_interaction_fr",
    l."last_year_of_service_review" AS "last_service_review",
    l."last_year_of_service_improvement_based_on_client_feedback" AS "last_service_improvement",
    l."use_of_CRA_number" AS "sin_usage",
    l."use_of_SIN_number" AS "cra_bn_identifier_usage",
    l."calls_received" AS "num_phone_enquiries",
    l."web_visits" AS "num_website_visits",
    l."telephone_applications" AS "num_applications_by_phone",
    l."online_applications" AS "num_applications_online",
    l."in_person_applications" AS "num_applications_in_person",
    l."postal_mail_applications" AS "num_applications_by_mail",
    l."email_applications" AS "num_applications_by_email",
    l."fax_applications" AS "num_applications_by_fax",
    l."other_applications" AS "num_applications_by_other",
    l."total_applications" AS "num_applications_total",
    l."service_url_en" AS "service_uri_en",
    l."service_url_fr" AS "service_uri_fr",
    l."special_remarks_en",
    l."special_remarks_fr",
    l."last_GBA",
    l."ident_platform",
    l."ident_platform_comments",
    l."how_has_the_service_been_assessed_for_accessibility"
  FROM services_legacy l LEFT JOIN legacy_programs p
    ON l.fiscal_yr = p.fiscal_yr AND l.service_id = p.service_id
),
si_all_tagged AS (
  SELECT
    "fiscal_yr",
    "service_id",
    "service_name_en",
    "service_name_fr",
    "service_description_en",
    "service_description_fr",
    array_to_string(list_sort(list_transform(string_split("service_type", ','), lambda t: upper(replace(t, ' ', '')))), ', ') AS "service_type",
    replace(replace(upper("service_recipient_type"), 'SOCIETAL', 'SOCIETY'), 'PERSONS', 'PERSON') AS "service_recipient_type",
    array_to_string(list_sort(list_transform(string_split("service_scope", ','), lambda t: upper(replace(t, ' ', '')))), ', ') AS "service_scope",
    replace(replace(array_to_string(list_sort(list_transform(string_split("client_target_groups", ','), lambda t: upper(replace(t, ' ', '')))), ', '), 'SOCIETAL', 'SOCIETY'), 'PERSONS', 'PERSON') AS "client_target_groups",
    "program_id",
    "program_name_en",
    "program_name_fr",
    array_to_string(list_sort(list_transform(string_split("client_feedback_channel", ','), lambda t: upper(replace(t, ' ', '')))), ', ') AS "client_feedback_channel",
    upper("service_fee") AS "service_fee",
    "automated_decision_system",
    "automated_decision_system_description_en",
    "automated_decision_system_description_fr",
    "os_account_registration",
    "os_authentication",
    "os_application",
    "os_decision",
    "os_issuance",
    "os_issue_resolution_feedback",
    "os_comments_client_interaction_en",
    "os_comments_client_interaction_fr",
    CASE WHEN "last_service_review" <> 'N' THEN "last_service_review" END AS "last_service_review",
    CASE WHEN "last_service_improvement" <> 'N' THEN "last_service_improvement" END AS "last_service_improvement",
    "sin_usage",
    "cra_bn_identifier_usage",
    "num_phone_enquiries",
    "num_website_visits",
    "num_applications_by_phone",
    "num_applications_online",
    "num_applications_in_person",
    "num_applications_by_mail",
    "num_applications_by_email",
    "num_applications_by_fax",
    "num_applications_by_other",
    "num_applications_total",
    "service_uri_en",
    "service_uri_fr",
    "special_remarks_en",
    "special_remarks_fr",
    "last_GBA",
    "ident_platform",
    "ident_platform_comments",
    "how_has_the_service_been_assessed_for_accessibility",
    a.org_name_variant, a.org_id, d.department_en, d.department_fr,
    coalesce(contains(array_to_string(list_sort(list_transform(string_split("service_scope", ','), lambda t: upper(replace(t, ' ', '')))), ', '), 'EXTERN')
             OR contains(array_to_string(list_sort(list_transform(string_split("service_scope", ','), lambda t: upper(replace(t, ' ', '')))), ', '), 'ENTERPRISE'), false) AS service_scope_ext_or_ent,
    s.fiscal_yr || '_' || CAST(a.org_id AS VARCHAR) || '_' || s.service_id AS fy_org_id_service_id,
    s.source
  FROM stacked_services s
  JOIN org_aliases a ON s.org_name = a.org_name_variant
  LEFT JOIN dept d ON a.org_id = d.org_id
),
si_all AS (SELECT * EXCLUDE (source) FROM si_all_tagged),
stacked_standards AS (
  SELECT owner_org AS org_name, 'standards' AS source,
    "fiscal_yr", "service_id", "service_name_en", "service_name_fr", "service_standard_id", "service_standard_en", "service_standard_fr", "type", "channel", "channel_comments_en", "channel_comments_fr", CASE WHEN TRY_CAST("target" AS DECIMAL(38,6)) IS NOT NULL THEN TRY_CAST("target" AS DOUBLE) END AS "target", CASE WHEN TRY_CAST("performance" AS DECIMAL(38,6)) IS NOT NULL THEN TRY_CAST("performance" AS DOUBLE) END AS "performance", "volume_meeting_target", "total_volume", "target_met", "comments_en", "comments_fr", "standards_targets_uri_en", "standards_targets_uri_fr", "performance_results_uri_en", "performance_results_uri_fr", NULL::VARCHAR AS "gcss_tool_fiscal_yr", NULL::VARCHAR AS "target_type"
  FROM standards
  UNION ALL
  SELECT department_name_en AS org_name, 'standards_legacy' AS source,
    "fiscal_yr" AS "fiscal_yr", "service_id" AS "service_id", "service_name_en" AS "service_name_en", "service_name_fr" AS "service_name_fr", "service_std_id" AS "service_standard_id", "service_std_en" AS "service_standard_en", "service_std_fr" AS "service_standard_fr", CASE "service_std_type" WHEN 'Timeliness' THEN 'TML' WHEN 'Accuracy' THEN 'ACY' WHEN 'Access' THEN 'ACS' WHEN 'Other' THEN 'OTH' ELSE "service_std_type" END AS "type", "channel" AS "channel", "standard_channel_comment_en" AS "channel_comments_en", "standard_channel_comment_fr" AS "channel_comments_fr", CASE WHEN TRY_CAST(trim(replace("service_std_target", '%', '')) AS DECIMAL(38,6)) IS NOT NULL THEN TRY_CAST(trim(replace("service_std_target", '%', '')) AS DOUBLE) END / 100.0 AS "target", CASE WHEN TRY_CAST(trim(replace("performance", '%', '')) AS DECIMAL(38,6)) IS NOT NULL THEN TRY_CAST(trim(replace("performance", '%', '')) AS DOUBLE) END / 100.0 AS "performance", "volume_meeting_target" AS "volume_meeting_target", "total_volume" AS "total_volume", "target_met" AS "target_met", "standard_comment_en" AS "comments_en", "standard_comment_fr" AS "comments_fr", "service_std_url_en" AS "standards_targets_uri_en", "service_std_url_fr" AS "standards_targets_uri_fr", "realtime_result_url_en" AS "performance_results_uri_en", "realtime_result_url_fr" AS "performance_results_uri_fr", "gcss_tool_fiscal_yr" AS "gcss_tool_fiscal_yr", "target_type" AS "target_type"
  FROM standards_legacy
),
ss_all_tagged AS (
  SELECT
    "fiscal_yr",
    "service_id",
    "service_name_en",
    "service_name_fr",
    "service_standard_id",
    "service_standard_en",
    "service_standard_fr",
    "type",
    upper("channel") AS "channel",
    "channel_comments_en",
    "channel_comments_fr",
    "target",
    "performance",
    "volume_meeting_target",
    "total_volume",
    "target_met",
    "comments_en",
    "comments_fr",
    "standards_targets_uri_en",
    "standards_targets_uri_fr",
    "performance_results_uri_en",
    "performance_results_uri_fr",
    "gcss_tool_fiscal_yr",
    "target_type",
    a.org_name_variant, a.org_id, d.department_en, d.department_fr,
    s.fiscal_yr || '_' || CAST(a.org_id AS VARCHAR) || '_' || s.service_id AS fy_org_id_service_id,
    s.fiscal_yr || '_' || CAST(a.org_id AS VARCHAR) || '_' || s.service_id || '_' || s.service_standard_id
      AS fy_org_id_service_id_std_id,
    s.source
  FROM stacked_standards s
  JOIN org_aliases a ON s.org_name = a.org_name_variant
  LEFT JOIN dept d ON a.org_id = d.org_id
),
ss_all AS (SELECT * EXCLUDE (source) FROM ss_all_tagged),
si AS (SELECT * EXCLUDE (service_scope_ext_or_ent) FROM si_all WHERE service_scope_ext_or_ent),
ss AS (
  SELECT * FROM ss_all x
  WHERE EXISTS (SELECT 1 FROM si WHERE si.fiscal_yr = x.fiscal_yr AND si.org_id = x.org_id
                AND si.service_id = x.service_id)
)
