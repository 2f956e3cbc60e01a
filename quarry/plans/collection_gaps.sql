-- Every hour of the period for every account, and the unbroken runs of hours without a successful fetch.
WITH handles AS (
  SELECT DISTINCT coalesce(nullif(regexp_extract(url, '@([^@?/]*)', 1), ''), username) AS handle FROM roster
), fetches AS (
  SELECT username, timezone('UTC', collected_at) AS fetched_at, bool_or(userInfo.user.id IS NOT NULL) AS found
  FROM profile_payloads GROUP BY ALL
), hours AS (
  SELECT handle, unnest(range(TIMESTAMP '2026-02-10', TIMESTAMP '2026-02-15', INTERVAL 1 HOUR)) AS hour FROM handles
), seen AS (
  SELECT h.handle, h.hour, coalesce(bool_or(f.found), false) AS collected, count(f.fetched_at) AS fetches
  FROM hours h LEFT JOIN fetches f ON f.username = h.handle AND date_trunc('hour', f.fetched_at) = h.hour GROUP BY ALL
), runs AS (
  SELECT *, sum(CAST(collected AS INT)) OVER (PARTITION BY handle ORDER BY hour) AS run FROM seen
)
SELECT handle, min(hour) AS gap_start, count(*) AS missed_hours, CAST(sum(fetches) AS BIGINT) AS failed_fetches
FROM runs WHERE NOT collected GROUP BY handle, run
