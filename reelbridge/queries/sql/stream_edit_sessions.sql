WITH events AS (
    SELECT DISTINCT seq, operation_type, doc_key, cluster_time FROM change_events WHERE doc_key IS NOT NULL
), pauses AS (
    SELECT *, epoch_us(cluster_time) - lag(epoch_us(cluster_time)) OVER timeline AS pause
    FROM events
    WINDOW timeline AS (PARTITION BY doc_key ORDER BY cluster_time, seq)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60000000::BIGINT) OVER timeline AS session
    FROM pauses
    WINDOW timeline AS (PARTITION BY doc_key ORDER BY cluster_time, seq)
)
SELECT doc_key,
       make_timestamp(epoch_us(min(cluster_time))) AS first_time,
       make_timestamp(epoch_us(max(cluster_time))) AS last_time,
       count(*) AS n_events,
       max(seq) AS last_seq,
       arg_max(operation_type, seq) AS last_operation
FROM numbered
GROUP BY doc_key, session
