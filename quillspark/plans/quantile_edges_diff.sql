-- quantile_edges_diff: stored edges of month 202401 and source app against fresh ones
WITH rows_ AS (
  SELECT features, unnest(range(0, (SELECT max(len(string_split(features, '_'))) FROM feature_snapshots
                                     WHERE ds = 202401 AND source = 'app' AND features IS NOT NULL))) AS i
  FROM feature_snapshots WHERE ds = 202401 AND source = 'app'
),
long AS (SELECT 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM rows_),
ranked AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rn,
                  count(*) OVER (PARTITION BY feature) AS n FROM long WHERE value IS NOT NULL),
picked AS (SELECT feature, list(CAST(value AS DOUBLE) ORDER BY k) AS edges
           FROM ranked CROSS JOIN range(1, 10) t(k) WHERE rn = (k * n + 9) // 10 GROUP BY ALL),
feats AS (SELECT DISTINCT feature FROM long),
fresh AS (SELECT f.feature AS feature_index, coalesce(p.edges, CAST([] AS DOUBLE[])) AS quantiles,
                 CAST(202401 AS BIGINT) AS ds, 'app' AS source_name
          FROM feats f LEFT JOIN picked p USING (feature))

, stored AS (SELECT DISTINCT feature_index, quantiles FROM quantile_edges WHERE ds = 202401 AND source_name = 'app'),
pairs AS (
  SELECT feature_index, s.quantiles AS stored, f.quantiles AS fresh, unnest(range(1, 1 + greatest(coalesce(len(s.quantiles), 0), coalesce(len(f.quantiles), 0)))) AS i
  FROM stored s FULL JOIN fresh f USING (feature_index)
)
SELECT feature_index, CAST(stored AS DOUBLE[]) AS stored, fresh, CAST(count(*) AS INTEGER) AS moved
FROM pairs WHERE stored[i] IS DISTINCT FROM CAST(fresh[i] AS FLOAT) GROUP BY ALL
