-- uses: updated_products
SELECT * EXCLUDE (last_seq) FROM updated_products
