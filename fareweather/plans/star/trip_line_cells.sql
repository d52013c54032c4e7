-- uses: line_cells
SELECT *, list_transform([cells[2], cells[3]], lambda text: CASE
    WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
     AND text NOT LIKE '%/0000 %'
    THEN date_trunc('minute', try_strptime(text, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']))
END) AS times
FROM line_cells
WHERE source = 'trips'
