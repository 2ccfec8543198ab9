-- width_profile: slot-count histogram of every (ds, source)
WITH h AS (SELECT ds, source, CAST(len(string_split(features, '_')) AS INTEGER) AS width, count(*) AS rows
           FROM feature_snapshots WHERE features IS NOT NULL GROUP BY ALL)
SELECT ds, source, width, rows, count(*) OVER (PARTITION BY ds, source) = 1 AS passes FROM h
