-- feature_missing_rates: every (ds, source) at its modal width
WITH widths AS (
  SELECT ds, source, w FROM (
    SELECT ds, source, len(string_split(features, '_')) AS w,
           row_number() OVER (PARTITION BY ds, source ORDER BY count(*) DESC, len(string_split(features, '_'))) AS rn
    FROM feature_snapshots WHERE features IS NOT NULL GROUP BY ds, source, w)
  WHERE rn = 1
),
rows_ AS (SELECT f.ds, f.source, f.features, unnest(range(0, w.w)) AS i FROM feature_snapshots f JOIN widths w USING (ds, source)),
long AS (SELECT ds, source, 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM rows_)
SELECT ds, source, feature, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS missing,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_rate
FROM long GROUP BY ALL
