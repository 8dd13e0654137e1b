-- service_directory: statement of the job's result over the harmonised tables.
SELECT s.service_id, s.service_name_en, s.service_name_fr, s.department_en, s.department_fr, s.org_id,
  b.fiscal_yr_first, b.fiscal_yr_latest,
  coalesce(contains(s.service_scope, 'EXTERN') OR contains(s.service_scope, 'ENTERPRISE'), false) AS service_scope_ext_or_ent
FROM si_all s JOIN (SELECT service_id, min(fiscal_yr) AS fiscal_yr_first, max(fiscal_yr) AS fiscal_yr_latest
                    FROM si_all GROUP BY service_id) b
  ON s.service_id = b.service_id AND s.fiscal_yr = b.fiscal_yr_latest
