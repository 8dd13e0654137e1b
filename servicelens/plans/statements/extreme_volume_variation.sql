-- extreme_volume_variation: statement of the job's result over the harmonised tables.
, vrows AS (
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
)
SELECT k.fiscal_yr, k.org_id, k.service_id, k.v AS num_applications_total, h.history
FROM (SELECT vk.*, st.n FROM vkept vk JOIN stats st USING (org_id, service_id)) k
JOIN stats st USING (org_id, service_id) JOIN hist h USING (org_id, service_id)
WHERE k.fiscal_yr = k.latest AND (k.n * k.v - st.s) * (k.n * k.v - st.s) * (k.n - 1) > 400 * k.n * (k.n * st.q - st.s * st.s)
