-- reused_service_ids: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id FROM si_all s
WHERE EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id)
  AND (NOT EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id AND r.org_id = s.org_id)
       OR EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id AND r.org_id = s.org_id
                  AND r.date_transferred <= make_date(TRY_CAST(split_part(s.fiscal_yr, '-', -1) AS INTEGER), 3, 31)))
