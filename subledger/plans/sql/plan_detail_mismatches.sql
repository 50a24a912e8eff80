WITH d AS (
  SELECT 'wifi' AS service, wplan_id AS plan_id FROM wifi_terms
  UNION SELECT 'tv', tplan_id FROM tv_terms
  UNION SELECT 'mobile', mplan_id FROM mobile_terms),
f AS (
  SELECT plan_id, 'wifi' AS service, has_wifi AS flag FROM tariffs
  UNION ALL SELECT plan_id, 'tv', has_tv FROM tariffs
  UNION ALL SELECT plan_id, 'mobile', has_mobile FROM tariffs)
SELECT f.plan_id, f.service, 'missing_detail' AS problem FROM f
WHERE f.flag AND NOT EXISTS (SELECT 1 FROM d WHERE d.plan_id = f.plan_id AND d.service = f.service)
UNION ALL
SELECT d.plan_id, d.service, 'unflagged_detail' FROM d JOIN f ON f.plan_id = d.plan_id AND f.service = d.service
WHERE NOT f.flag
UNION ALL
SELECT d.plan_id, d.service, 'unknown_plan' FROM d WHERE d.plan_id NOT IN (SELECT plan_id FROM tariffs)
