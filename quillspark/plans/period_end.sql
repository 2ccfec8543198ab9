-- period_end: month end of every day key of the scores and month key of the snapshots
WITH k AS (SELECT ds AS key FROM model_scores UNION SELECT CAST(ds AS VARCHAR) FROM feature_snapshots)
SELECT key, strftime(last_day(CASE WHEN length(key) = 6 THEN strptime(key, '%Y%m') ELSE strptime(key, '%Y%m%d') END), '%Y%m%d') AS period_end FROM k
