WITH d AS (
    SELECT deployment_id, coalesce(environment, 'dev') AS environment, coalesce(location, 'Canada Central') AS location,
           coalesce(location_abbr, 'ca') AS location_abbr
    FROM deployments
),
v AS (
    SELECT *, list_filter([
               CASE WHEN environment NOT IN ('dev', 'test', 'prod') THEN 'bad_environment' END,
               CASE WHEN location NOT IN ('Canada Central', 'Canada East') THEN 'bad_location' END,
               CASE WHEN location_abbr NOT IN ('ca', 'ce') THEN 'bad_location_abbr' END], lambda x: x IS NOT NULL) AS violations
    FROM d
)
SELECT deployment_id, environment, location, location_abbr, violations, len(violations) = 0 AS valid FROM v
