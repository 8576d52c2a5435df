WITH r AS (
    SELECT DISTINCT request_id, ts, store_id, trim(client_ip) AS client_ip, operation FROM store_requests
)
SELECT store_id, client_ip, date_trunc('minute', ts) AS minute, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts,
       list_sort(list(DISTINCT operation)) AS operations
FROM r GROUP BY ALL HAVING count(*) > 50
