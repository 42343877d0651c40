WITH timed AS (
    SELECT 'funnel_events' AS source, event_time AS moment, landed_at FROM timed_events
    UNION ALL
    SELECT 'pos_lines', try_strptime(created, '%Y-%m-%dT%H:%M:%S') AS moment, landed_at
    FROM pos_lines WHERE strftime(moment, '%Y-%m-%dT%H:%M:%S') = created AND year(moment) > 0
    UNION ALL
    SELECT 'bills', created, landed_at FROM bills WHERE created IS NOT NULL
), counted AS (
    SELECT source,
           list_min([hours FOR hours IN [12, 24, 48, 72, 168, 336, 672]
                     IF landed_at BETWEEN moment AND moment + to_hours(hours)]) AS within_hours,
           count(*) AS row_count
    FROM timed GROUP BY ALL
)
SELECT *,
       (SELECT sum(row_count) FROM counted WHERE source = c.source AND within_hours <= c.within_hours)
           / sum(row_count) OVER (PARTITION BY source) AS share_arrived
FROM counted c
