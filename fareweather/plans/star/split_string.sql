SELECT location_id, nta_name, len(names)::INT AS pieces, names[1] AS first_piece,
       names[-1] AS last_piece
FROM (SELECT *, string_split(nta_name, '/') AS names FROM taxi_zones)
