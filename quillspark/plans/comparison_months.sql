-- comparison_months: months 202304 + 0..24 later than each snapshot month
WITH r AS (SELECT CAST(strftime(DATE '2023-04-01' + INTERVAL (k) MONTH, '%Y%m') AS BIGINT) AS month FROM range(0, 25) t(k))
SELECT b.ds AS base, r.month FROM (SELECT DISTINCT ds FROM feature_snapshots) b JOIN r ON r.month > b.ds
