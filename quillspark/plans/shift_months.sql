-- shift_months: every snapshot month moved by -1 month
SELECT ds, CAST(strftime(strptime(CAST(ds AS VARCHAR), '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS BIGINT) AS shifted
FROM (SELECT DISTINCT ds FROM feature_snapshots)
