SELECT units_received < units_ordered AS had_shortfall, count(*) AS order_count
FROM raw_replenishment_logs
GROUP BY ALL
