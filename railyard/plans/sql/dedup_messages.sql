-- One row per distinct message text with its first id, first batch and delivery counts.
SELECT value, min(msg_id) AS first_msg_id, min(batch_ts) AS first_ts,
       count(*) AS n_deliveries, count(DISTINCT msg_id) AS n_ids
FROM timetable_messages GROUP BY value
