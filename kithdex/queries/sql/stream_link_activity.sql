SELECT date_trunc('hour', event_time) AS hour_start, count(*) FILTER (op = 'add') AS n_adds,
       count(*) FILTER (op = 'remove') AS n_removes,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS n_late
FROM usable_events
GROUP BY ALL
