WITH f AS (
    SELECT DISTINCT * FROM flow_logs
)
SELECT network_id, CAST(ts AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) / count(*) AS late_share
FROM f GROUP BY ALL
