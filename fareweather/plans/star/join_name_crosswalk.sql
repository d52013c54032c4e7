-- uses: name_matches
SELECT * FROM name_matches
