-- Each fetched response with the first reason it is rejected, or none.
SELECT response_id, cycle_ts, rer_line, feed, status,
       reason IS NULL AS accepted, reason AS reject_reason
FROM (
  SELECT *,
         CASE WHEN status IS NULL THEN 'no_response'
              WHEN status <> 200 THEN 'status'
              WHEN body IS NULL THEN 'empty'
              WHEN contains(body, 'Token absent') THEN 'token'
              WHEN contains(body, 'error') THEN 'error' END AS reason
  FROM feed_responses)
