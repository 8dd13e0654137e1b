-- org_registry: statement of the job's result over the harmonised tables.
SELECT org_id, max(CASE WHEN lang = 'en' THEN abbreviation END) AS abbreviation_en, max(CASE WHEN lang = 'fr' THEN abbreviation END) AS abbreviation_fr, max(CASE WHEN lang = 'en' THEN org_type END) AS org_type_en, max(CASE WHEN lang = 'fr' THEN org_type END) AS org_type_fr, max(CASE WHEN lang = 'en' THEN status END) AS status_en, max(CASE WHEN lang = 'fr' THEN status END) AS status_fr, max(CASE WHEN lang = 'en' THEN legal_title END) AS legal_title_en, max(CASE WHEN lang = 'fr' THEN legal_title END) AS legal_title_fr, max(CASE WHEN lang = 'en' THEN applied_title END) AS applied_title_en, max(CASE WHEN lang = 'fr' THEN applied_title END) AS applied_title_fr, max(CASE WHEN lang = 'en' THEN website END) AS website_en, max(CASE WHEN lang = 'fr' THEN website END) AS website_fr FROM org_profiles WHERE org_id IS NOT NULL GROUP BY org_id
