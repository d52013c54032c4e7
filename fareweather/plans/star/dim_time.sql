-- uses: study_hours
SELECT * EXCLUDE (hour_start) FROM study_hours
