SELECT *, row_number() OVER () AS rid,
       (lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS located
FROM events_flatten_all
