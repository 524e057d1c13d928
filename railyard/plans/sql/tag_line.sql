-- Feed and line code of every saved file, read from its name.
SELECT path,
       nullif(regexp_extract(regexp_extract(path, '[^/]*$'),
         '^(lines|stop_points|stop_areas|vehicle_journeys)_(.*)-([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})(-[0-9]+)?\.json$', 1), '') AS feed,
       nullif(regexp_extract(regexp_extract(path, '[^/]*$'),
         '^(lines|stop_points|stop_areas|vehicle_journeys)_(.*)-([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})(-[0-9]+)?\.json$', 2), '') AS rer_line
FROM feed_snapshots
