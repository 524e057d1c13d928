-- Fixed display colour of every requested line code.
SELECT rer_line,
       CASE rer_line WHEN 'A' THEN 'red' WHEN 'B' THEN 'blue' WHEN 'C' THEN 'goldenrod'
                     WHEN 'D' THEN 'green' WHEN 'E' THEN 'purple' END AS color
FROM (SELECT DISTINCT rer_line FROM feed_responses)
