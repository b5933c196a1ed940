SELECT promotion_id, store_id, sku_id, (end_date - start_date + 1)::INT AS promo_days,
       coalesce(sum(daily_units_sold) FILTER (sale_date BETWEEN start_date AND end_date), 0)::BIGINT
           AS promo_units,
       coalesce(sum(daily_units_sold) FILTER (start_date - sale_date BETWEEN 1 AND 30), 0)::BIGINT
           AS baseline_units,
       CASE WHEN baseline_units > 0 THEN (promo_units / promo_days) / (baseline_units / 30) END
           AS observed_lift,
       demand_lift_factor
FROM (SELECT DISTINCT * FROM stg_promotions) LEFT JOIN sales_per_day USING (store_id, sku_id)
WHERE start_date <= end_date AND store_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY promotion_id, store_id, sku_id, start_date, end_date, demand_lift_factor
