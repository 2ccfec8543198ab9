-- feature_width_check: month 202401, source app
SELECT CAST(len(string_split(features, '_')) AS INTEGER) AS width, count(*) AS rows
FROM feature_snapshots WHERE ds = 202401 AND source = 'app' AND features IS NOT NULL GROUP BY 1
