-- Carries every alerting count through each day on which it is in force.
WITH in_force AS (
    SELECT *, lead(snapshot_date, 1, (SELECT max(snapshot_date) + 1 FROM assessed_counts)) OVER (
        PARTITION BY store_id, sku_id ORDER BY snapshot_date, snapshot_id) AS replaced_on
    FROM assessed_counts
    WHERE snapshot_date IS NOT NULL
), alert_days AS (
    SELECT store_id, sku_id, severity,
           unnest(range(snapshot_date, replaced_on, INTERVAL 1 DAY))::DATE AS alert_date
    FROM in_force
    WHERE severity IS NOT NULL
), with_previous AS (
    SELECT *, lag(alert_date) OVER (PARTITION BY store_id, sku_id ORDER BY alert_date) AS previous
    FROM alert_days
)
SELECT alert_date, store_id, count(*) FILTER (severity = 'critical') AS critical_alerts,
       count(*) FILTER (severity = 'high') AS high_alerts,
       count(*) FILTER (previous IS NULL OR previous < alert_date - 1) AS new_alerts
FROM with_previous
GROUP BY ALL
