SELECT account_type, account_name, object_id, count(*) AS sign_ins, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(account_type IN ('user', 'servicePrincipal'), false) AND object_id IS NOT NULL AS resolvable
FROM sign_ins GROUP BY ALL
