-- last_weekday_of_month: last Sunday of every snapshot month
WITH e AS (SELECT ds, CAST(last_day(strptime(CAST(ds AS VARCHAR), '%Y%m')) AS DATE) AS d FROM (SELECT DISTINCT ds FROM feature_snapshots))
SELECT ds, strftime(d - CAST(dayofweek(d) AS INTEGER), '%Y%m%d') AS last_day FROM e
