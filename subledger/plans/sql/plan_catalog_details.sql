SELECT t.plan_id, t.sp_id, t.price, t.cycle, w.usage, w.speed, w.extra_charge, v.tname, v.tv_services,
       m.data_speed, m.calling, m.sms
FROM tariffs t
LEFT JOIN wifi_terms w ON w.wplan_id = t.plan_id
LEFT JOIN tv_terms v ON v.tplan_id = t.plan_id
LEFT JOIN mobile_terms m ON m.mplan_id = t.plan_id
