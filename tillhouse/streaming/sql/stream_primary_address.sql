-- uses: single_primary_address
SELECT * FROM single_primary_address
