SELECT alert_type, severity,
       CASE WHEN alert_type = 'stockout_risk' THEN 1 WHEN severity = 'watch' THEN 2 ELSE 3 END
           AS tier,
       count(*) AS alert_count, count(DISTINCT store_id) AS store_count
FROM daily_alerts
GROUP BY ALL
