SELECT success_pct, event_count, total_loss, test_days, catchable_events,
       round(10000 * catchable_events / nullif(event_count, 0)) / 100 AS catchable_event_pct,
       catchable_loss, round(100 * catchable_loss / nullif(total_loss, 0), 2) AS catchable_loss_pct,
       catchable_loss * success_pct / 100 AS recaptured,
       round(100 * recaptured / nullif(total_loss, 0), 2) AS recaptured_pct,
       recaptured * 365 / greatest(test_days, 1) AS annualized
FROM (
    SELECT unnest([40, 50, 60]) AS success_pct, count(*) AS event_count,
           coalesce(sum(estimated_lost_revenue), 0) AS total_loss,
           coalesce(max(stockout_date) - min(stockout_date), 0)::INT AS test_days,
           count(*) FILTER (catchable) AS catchable_events,
           coalesce(sum(estimated_lost_revenue) FILTER (catchable), 0) AS catchable_loss
    FROM backtest_catchable_events
)
