WITH f AS (SELECT DISTINCT * FROM change_feed),
l AS (SELECT entity, upper(trim(action)) AS action,
             CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) AS lag FROM f)
SELECT entity, action, count(*) AS changes, count(*) FILTER (WHERE lag > 86400) AS late_changes, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
