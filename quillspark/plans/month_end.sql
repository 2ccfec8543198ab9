-- month_end: last day of every snapshot month
SELECT ds, strftime(last_day(strptime(CAST(ds AS VARCHAR), '%Y%m')), '%Y%m%d') AS month_end FROM (SELECT DISTINCT ds FROM feature_snapshots)
