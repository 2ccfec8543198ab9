-- month_calendar: calendar facts of every snapshot month
WITH m AS (SELECT ds, CAST(strptime(CAST(ds AS VARCHAR), '%Y%m') AS DATE) AS first FROM (SELECT DISTINCT ds FROM feature_snapshots)),
e AS (SELECT ds, first, CAST(last_day(first) AS DATE) AS d FROM m)
SELECT ds,
       CAST(strftime(first - INTERVAL 1 MONTH, '%Y%m') AS BIGINT) AS prev_month,
       CAST(strftime(first + INTERVAL 1 MONTH, '%Y%m') AS BIGINT) AS next_month,
       strftime(d, '%Y%m%d') AS month_end,
       strftime(d - CAST(dayofweek(d) AS INTEGER), '%Y%m%d') AS last_sunday,
       CAST(day(d) AS INTEGER) AS days
FROM e
