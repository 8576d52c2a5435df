WITH r AS (
    SELECT DISTINCT request_id, ts, store_id, trim(client_ip) AS client_ip, tls_version FROM store_requests
),
w AS (
    SELECT r.* FROM r JOIN store_policies p USING (store_id)
    WHERE p.min_tls IS NOT NULL AND (r.tls_version IS NULL
       OR TRY_CAST(split_part(r.tls_version, '.', 1) AS INTEGER) < TRY_CAST(split_part(p.min_tls, '.', 1) AS INTEGER)
       OR (TRY_CAST(split_part(r.tls_version, '.', 1) AS INTEGER) = TRY_CAST(split_part(p.min_tls, '.', 1) AS INTEGER)
           AND TRY_CAST(split_part(r.tls_version, '.', 2) AS INTEGER) < TRY_CAST(split_part(p.min_tls, '.', 2) AS INTEGER)))
)
SELECT store_id, client_ip, count(*) AS requests,
       coalesce(list_sort(list(DISTINCT tls_version) FILTER (WHERE tls_version IS NOT NULL)), []::VARCHAR[]) AS versions,
       count(*) FILTER (WHERE tls_version IS NULL) AS unknown_version, min(ts) AS first_ts, max(ts) AS last_ts
FROM w GROUP BY ALL
