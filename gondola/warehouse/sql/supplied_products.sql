SELECT * FROM raw_products LEFT JOIN raw_suppliers USING (supplier_id)
