SELECT store_id, sku_id, sale_date, anomaly_type, z_score,
       (SELECT count(DISTINCT promotion_id) FROM stg_promotions offer
        WHERE offer.store_id = odd.store_id AND offer.sku_id = odd.sku_id
          AND odd.sale_date BETWEEN start_date AND end_date) AS active_promotions,
       (SELECT count(*) FROM merge_stockout_updates gap
        WHERE gap.store_id = odd.store_id AND gap.sku_id = odd.sku_id
          AND odd.sale_date BETWEEN stockout_date AND coalesce(restock_date, odd.sale_date))
           AS active_stockouts
FROM anomaly_sales odd
WHERE is_anomaly
