-- Each timed row of the relation `events` once for each of its three windows.
SELECT *, ventana_inicio + INTERVAL 30 SECOND AS ventana_fin
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, evento_ts) - to_seconds(unnest([0, 10, 20])) AS ventana_inicio
      FROM events WHERE evento_ts IS NOT NULL)
