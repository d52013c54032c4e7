-- uses: nta_rows
SELECT * FROM nta_rows
