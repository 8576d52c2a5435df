WITH edits AS (
    SELECT store_id, trim(ip) AS ip, ts, edit_id, action FROM firewall_edits
),
marked AS (
    SELECT *,
           last_value(CASE WHEN action IN ('add', 'remove') THEN action END IGNORE NULLS)
               OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM edits
),
changes AS (
    SELECT store_id, ip, ts, edit_id, action FROM marked
    WHERE (action = 'add' AND coalesce(before, 'remove') <> 'add') OR (action = 'remove' AND before = 'add')
),
paired AS (
    SELECT *, lead(ts) OVER (PARTITION BY store_id, ip ORDER BY ts, edit_id) AS next_ts FROM changes
),
intervals AS (
    SELECT store_id, ip, ts AS valid_from, next_ts AS valid_to FROM paired
    WHERE action = 'add' AND (next_ts IS NULL OR next_ts <> ts)
),
req AS (
    SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM store_requests)
),
on_list AS (
    SELECT DISTINCT r.rid FROM req r JOIN intervals i
      ON i.store_id = r.store_id AND i.ip = trim(r.client_ip) AND i.valid_from <= r.ts AND (i.valid_to IS NULL OR r.ts < i.valid_to)
),
gated AS (
    SELECT r.*, p.store_id AS p_store, p.private_endpoint, p.public_network, p.bypass, p.default_action, p.min_tls,
           p.allow_shared_key, p.allow_anonymous,
           CASE
               WHEN p.store_id IS NULL THEN 'no_policy'
               WHEN p.private_endpoint AND r.via_private_endpoint THEN 'private_endpoint'
               WHEN NOT p.public_network THEN 'public_disabled'
               WHEN p.bypass = 'AzureServices' AND r.trusted_service THEN 'bypass'
               WHEN o.rid IS NOT NULL THEN 'allowlist'
               WHEN p.default_action = 'Deny' THEN 'default_deny'
               ELSE 'default_allow'
           END AS gate
    FROM req r LEFT JOIN store_policies p ON p.store_id = r.store_id LEFT JOIN on_list o ON o.rid = r.rid
),
judged AS (
    SELECT *,
           CASE
               WHEN min_tls IS NOT NULL AND (tls_version IS NULL
                    OR TRY_CAST(split_part(tls_version, '.', 1) AS INTEGER) < TRY_CAST(split_part(min_tls, '.', 1) AS INTEGER)
                    OR (TRY_CAST(split_part(tls_version, '.', 1) AS INTEGER) = TRY_CAST(split_part(min_tls, '.', 1) AS INTEGER)
                        AND TRY_CAST(split_part(tls_version, '.', 2) AS INTEGER) < TRY_CAST(split_part(min_tls, '.', 2) AS INTEGER))) THEN 'tls'
               WHEN allow_shared_key = false AND auth_type = 'shared_key' THEN 'shared_key'
               WHEN allow_anonymous = false AND auth_type = 'anonymous' THEN 'anonymous'
           END AS auth_fail
    FROM gated
)
, verdicts AS (
SELECT request_id, ts, store_id, client_ip, gate, status_code,
       CASE WHEN gate = 'no_policy' THEN NULL
            WHEN gate IN ('public_disabled', 'default_deny') THEN false
            WHEN auth_fail IS NOT NULL THEN false
            ELSE true END AS allowed,
       CASE WHEN gate IN ('no_policy', 'public_disabled', 'default_deny') THEN gate
            ELSE coalesce(auth_fail, gate) END AS reason
FROM judged
)
SELECT i.store_id, i.ip, i.valid_from, i.valid_to, count(DISTINCT v.request_id) AS requests,
       count(DISTINCT CASE WHEN v.reason = 'allowlist' THEN v.request_id END) AS admitted, max(v.ts) AS last_request_ts
FROM intervals i LEFT JOIN verdicts v
  ON v.store_id = i.store_id AND trim(v.client_ip) = i.ip AND i.valid_from <= v.ts AND (i.valid_to IS NULL OR v.ts < i.valid_to)
GROUP BY i.store_id, i.ip, i.valid_from, i.valid_to
