-- uses: handed_down_characteristics
SELECT * FROM handed_down_characteristics JOIN characteristic_values USING (characteristic_id)
