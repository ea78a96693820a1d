SELECT date_trunc('minute', make_timestamp(epoch_us(cluster_time))) AS window_start,
       operation_type,
       count(*) AS n_deliveries,
       count(DISTINCT seq) AS n_events,
       count(DISTINCT seq) FILTER (epoch_us(landed_at) - epoch_us(cluster_time) > 60000000) AS n_late,
       make_timestamp(epoch_us(max(landed_at))) AS last_landed_at
FROM change_events
GROUP BY window_start, operation_type
