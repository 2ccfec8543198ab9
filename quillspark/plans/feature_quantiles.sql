-- feature_quantiles: exact rank-rule deciles of every (ds, source, feature)
WITH widths AS (
  SELECT ds, source, w FROM (
    SELECT ds, source, len(string_split(features, '_')) AS w,
           row_number() OVER (PARTITION BY ds, source ORDER BY count(*) DESC, len(string_split(features, '_'))) AS rn
    FROM feature_snapshots WHERE features IS NOT NULL GROUP BY ds, source, w)
  WHERE rn = 1
),
rows_ AS (SELECT f.ds, f.source, f.features, unnest(range(0, w.w)) AS i FROM feature_snapshots f JOIN widths w USING (ds, source)),
long AS (SELECT ds, source, 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM rows_)
, ranked AS (
  SELECT ds, source, feature, value,
         row_number() OVER (PARTITION BY ds, source, feature ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY ds, source, feature) AS n
  FROM long WHERE value IS NOT NULL
),
picked AS (
  SELECT ds, source, feature, list(CAST(value AS DOUBLE) ORDER BY k) AS edges
  FROM ranked CROSS JOIN range(1, 10) t(k) WHERE rn = (k * n + 9) // 10 GROUP BY ALL
),
feats AS (SELECT DISTINCT ds, source, feature FROM long)
SELECT f.ds, f.source, f.feature, coalesce(p.edges, CAST([] AS DOUBLE[])) AS edges
FROM feats f LEFT JOIN picked p USING (ds, source, feature)
