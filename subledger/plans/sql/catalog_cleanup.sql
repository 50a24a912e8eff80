SELECT plan_id, 'PlanName_' || CAST(plan_id AS VARCHAR) AS plan_name, 'PlanDesc_' || CAST(plan_id AS VARCHAR) AS plan_desc,
  CASE WHEN plan_id BETWEEN 1 AND 20 OR plan_id BETWEEN 31 AND 40 THEN TRUE
       WHEN plan_id BETWEEN 21 AND 30 OR plan_id BETWEEN 41 AND 50 THEN FALSE ELSE has_wifi END AS has_wifi,
  CASE WHEN plan_id BETWEEN 6 AND 30 OR plan_id BETWEEN 46 AND 50 THEN TRUE
       WHEN plan_id BETWEEN 1 AND 5 OR plan_id BETWEEN 31 AND 45 THEN FALSE ELSE has_tv END AS has_tv,
  CASE WHEN plan_id BETWEEN 16 AND 45 THEN TRUE
       WHEN plan_id BETWEEN 1 AND 15 OR plan_id BETWEEN 46 AND 50 THEN FALSE ELSE has_mobile END AS has_mobile
FROM tariffs
