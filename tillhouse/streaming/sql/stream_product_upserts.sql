-- uses: updated_products
SELECT * EXCLUDE (update_count) FROM updated_products
