-- Timetable rows with the number of (stop-time row, stop-point row) pairs producing each.
WITH files AS (
  SELECT regexp_extract(regexp_extract(path, '[^/]*$'),
           '^(lines|stop_points|stop_areas|vehicle_journeys)_(.*)-([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})(-[0-9]+)?\.json$', 1) AS feed,
         regexp_extract(regexp_extract(path, '[^/]*$'),
           '^(lines|stop_points|stop_areas|vehicle_journeys)_(.*)-([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})(-[0-9]+)?\.json$', 2) AS rer_line,
         body
  FROM feed_snapshots WHERE json_valid(body)),
journeys AS (
  SELECT rer_line, unnest(CAST(json_extract(body, '$.vehicle_journeys') AS JSON[])) AS j
  FROM files WHERE feed = 'vehicle_journeys'),
times AS (
  SELECT rer_line, j ->> 'id' AS journey_id, unnest(CAST(j -> 'stop_times' AS JSON[])) AS s FROM journeys),
stop_times AS (
  SELECT rer_line, journey_id, s -> 'stop_point' ->> 'id' AS stop_point_id,
         s ->> 'arrival_time' AS arrival_time, s ->> 'departure_time' AS departure_time FROM times),
points AS (
  SELECT rer_line, unnest(CAST(json_extract(body, '$.stop_points') AS JSON[])) AS p
  FROM files WHERE feed = 'stop_points'),
stop_points AS (
  SELECT rer_line, p ->> 'id' AS stop_point_id, p ->> 'name' AS stop_point_name,
         p -> 'coord' ->> 'lon' AS longitude, p -> 'coord' ->> 'lat' AS latitude FROM points)
SELECT t.stop_point_id, t.journey_id, t.arrival_time, t.departure_time,
       p.stop_point_name, p.longitude, p.latitude, t.rer_line, count(*) AS n_pairs
FROM stop_times t JOIN stop_points p ON t.rer_line = p.rer_line AND t.stop_point_id = p.stop_point_id
GROUP BY ALL
