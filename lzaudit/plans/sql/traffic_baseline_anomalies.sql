WITH f AS (
    SELECT DISTINCT flow_id, network_id, ts FROM flow_logs
),
h AS (
    SELECT network_id, date_trunc('hour', ts) AS hour, count(*) AS flows FROM f GROUP BY ALL
),
s AS (
    SELECT network_id, avg(flows) AS m, stddev_pop(flows) AS sd FROM h GROUP BY ALL
)
SELECT h.network_id, h.hour, h.flows, s.m AS baseline_mean, s.sd AS baseline_std, (h.flows - s.m) / s.sd AS z
FROM h JOIN s USING (network_id) WHERE s.sd > 0 AND h.flows > s.m + 3 * s.sd
