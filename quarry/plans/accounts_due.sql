-- Roster accounts never refreshed or refreshed at least an hour before the run time.
SELECT r.username, coalesce(nullif(regexp_extract(r.url, '@([^@?/]*)', 1), ''), r.username) AS handle,
       s.last_update
FROM roster r LEFT JOIN refresh_state s USING (username)
WHERE s.last_update IS NULL
   OR s.last_update <= TIMESTAMPTZ '2026-02-15 00:00:00+00' - INTERVAL 3600 SECOND
