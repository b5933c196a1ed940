SELECT count(*) FILTER (gross_margin < 0) AS negative_margin_txns,
       round(100000 * negative_margin_txns / nullif(count(*), 0)) / 1000 AS pct_of_all_txns,
       sum(gross_margin) FILTER (gross_margin < 0) AS total_negative_margin_impact
FROM fact_sales
