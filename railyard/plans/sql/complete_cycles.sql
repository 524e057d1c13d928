-- Per refresh cycle: requested (line, feed) pairs, accepted pairs, rejected responses, publishable.
WITH v AS (
  SELECT cycle_ts, rer_line, feed,
         status = 200 AND body IS NOT NULL AND NOT contains(body, 'Token absent')
           AND NOT contains(body, 'error') AS ok
  FROM feed_responses),
r AS (
  SELECT cycle_ts, rer_line, feed, bool_or(coalesce(ok, false)) AS any_ok,
         count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected
  FROM v GROUP BY ALL)
SELECT cycle_ts, count(*) AS n_requests, count(*) FILTER (WHERE any_ok) AS n_accepted,
       CAST(sum(rejected) AS BIGINT) AS n_rejected, sum(rejected) = 0 AS complete
FROM r GROUP BY cycle_ts
