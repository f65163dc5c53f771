-- needs: altitude_tracks
WITH m AS (SELECT max(alt_bin) AS m FROM altitude_tracks)
SELECT g * 200.0 AS alt_bin, g + 1 AS ordinal
FROM m, range(0, CAST(floor(m.m / 200) AS BIGINT) + 1) AS r(g)
WHERE m.m IS NOT NULL AND m.m >= 0
