-- feedback_contradictions: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, client_feedback_channel, os_issue_resolution_feedback FROM si_all
WHERE (contains(client_feedback_channel, 'ONL') AND (os_issue_resolution_feedback IS NULL OR os_issue_resolution_feedback = 'N'))
   OR (client_feedback_channel IS NOT NULL AND NOT contains(client_feedback_channel, 'ONL') AND os_issue_resolution_feedback = 'Y')
