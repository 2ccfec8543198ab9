-- assign_bins: base month 202401, source app
WITH src_width AS (
  SELECT len(string_split(features, '_')) AS w FROM feature_snapshots
  WHERE source = 'app' AND features IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
base_rows AS (
  SELECT ds, features, unnest(range(0, (SELECT w FROM src_width))) AS i
  FROM feature_snapshots WHERE source = 'app' AND ds = 202401
),
long AS (SELECT ds, 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM base_rows),
edges AS (
  SELECT DISTINCT feature_index AS feature, CAST(quantiles AS DOUBLE[]) AS bins
  FROM quantile_edges WHERE ds = 202401 AND source_name = 'app'
),
joined AS (SELECT l.ds, l.feature, l.value, e.bins FROM long l LEFT JOIN edges e USING (feature))
SELECT ds, feature, value,
  CASE WHEN value IS NULL OR bins IS NULL THEN 'Missing'
       ELSE 'bin_' || CAST(coalesce(list_position(list_transform(bins, lambda b: b > value), true) - 1, len(bins)) AS VARCHAR) END AS bin
FROM joined
