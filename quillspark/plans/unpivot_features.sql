-- unpivot_features: source geo at its modal width
WITH src_width AS (
  SELECT len(string_split(features, '_')) AS w FROM feature_snapshots
  WHERE source = 'geo' AND features IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
rows_ AS (SELECT ds, features, unnest(range(0, (SELECT w FROM src_width))) AS i FROM feature_snapshots WHERE source = 'geo')
SELECT ds, 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM rows_
