-- interaction_points: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, 'account_registration' AS online_interaction_point, os_account_registration AS activation, 1 AS online_interaction_point_sort FROM si
UNION ALL
SELECT fiscal_yr, org_id, service_id, 'authentication' AS online_interaction_point, os_authentication AS activation, 2 AS online_interaction_point_sort FROM si
UNION ALL
SELECT fiscal_yr, org_id, service_id, 'application' AS online_interaction_point, os_application AS activation, 3 AS online_interaction_point_sort FROM si
UNION ALL
SELECT fiscal_yr, org_id, service_id, 'decision' AS online_interaction_point, os_decision AS activation, 4 AS online_interaction_point_sort FROM si
UNION ALL
SELECT fiscal_yr, org_id, service_id, 'issuance' AS online_interaction_point, os_issuance AS activation, 5 AS online_interaction_point_sort FROM si
UNION ALL
SELECT fiscal_yr, org_id, service_id, 'issue_resolution_feedback' AS online_interaction_point, os_issue_resolution_feedback AS activation, 6 AS online_interaction_point_sort FROM si
