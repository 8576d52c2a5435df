SELECT subscription_id, count(*) AS deployments, any_value(h.n) AS holders, any_value(h.n) = 0 AS missing
FROM deployments d, LATERAL (
    SELECT count(DISTINCT principal_id) AS n FROM role_grants g
    WHERE g.principal_type = 'ServicePrincipal' AND g.role_name = 'Contributor'
      AND g.scope = '/subscriptions/' || d.subscription_id
) h
GROUP BY subscription_id
