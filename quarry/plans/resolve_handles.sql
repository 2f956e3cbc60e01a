-- The handle after the first '@' of the profile url, else the configured name.
SELECT username, url, coalesce(nullif(regexp_extract(url, '@([^@?/]*)', 1), ''), username) AS handle
FROM roster
