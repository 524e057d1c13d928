-- Request URL and snapshot file prefix of every line and feed.
SELECT l.rer_line, f.feed,
       'https://api.transit-feed.example/v1/coverage/netx/lines/line:NETX:' || l.rer_line || f.suffix || '?count=200' AS url,
       f.feed || '_' || l.rer_line AS file_prefix
FROM (SELECT DISTINCT rer_line FROM feed_responses) l,
     (VALUES ('lines', ''), ('stop_points', '/stop_points'), ('stop_areas', '/stop_areas'),
             ('vehicle_journeys', '/vehicle_journeys')) f(feed, suffix)
