-- uses: ingest_ntas
SELECT * FROM ingest_ntas
