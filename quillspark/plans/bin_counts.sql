-- bin_counts: drift report of base month 202401, source app, comparison months 202402..202504
WITH base_width AS (
  SELECT max(len(string_split(features, '_'))) AS w
  FROM feature_snapshots WHERE ds = 202401 AND source = 'app' AND features IS NOT NULL
),
read_rows AS (
  SELECT ds, features, unnest(range(0, (SELECT w FROM base_width))) AS i
  FROM feature_snapshots WHERE source = 'app' AND ds IN (202401, 202402, 202403, 202404, 202405, 202406, 202407, 202408, 202409, 202410, 202411, 202412, 202501, 202502, 202503, 202504)
),
long AS (
  SELECT ds, 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM read_rows
),
edges AS (
  SELECT DISTINCT feature_index AS feature, CAST(quantiles AS DOUBLE[]) AS bins
  FROM quantile_edges WHERE ds = 202401 AND source_name = 'app'
),
binned AS (
  SELECT l.feature, l.ds,
         CASE WHEN l.value IS NULL OR e.bins IS NULL THEN 'Missing'
              ELSE 'bin_' || CAST(coalesce(list_position(list_transform(e.bins, lambda b: b > l.value), true) - 1, len(e.bins)) AS VARCHAR) END AS bin
  FROM long l LEFT JOIN edges e USING (feature)
),
counts AS (SELECT feature, ds, bin, count(*) AS cnt FROM binned GROUP BY ALL),
shares AS (SELECT feature, ds, bin, cnt, sum(cnt) OVER (PARTITION BY feature, ds) AS all_cnt,
                  cnt / sum(cnt) OVER (PARTITION BY feature, ds) AS ratio FROM counts),
pairs AS (SELECT DISTINCT feature, bin FROM shares),
months AS (SELECT unnest([202401, 202402, 202403, 202404, 202405, 202406, 202407, 202408, 202409, 202410, 202411, 202412, 202501, 202502, 202503, 202504]) AS ds),
piv AS (SELECT p.feature, p.bin, m.ds, s.ratio FROM pairs p CROSS JOIN months m
          LEFT JOIN shares s ON s.feature = p.feature AND s.bin = p.bin AND s.ds = m.ds),
terms AS (SELECT c.feature, c.bin, c.ds, (b.ratio - c.ratio) * ln(b.ratio / c.ratio) AS term
          FROM piv c JOIN piv b ON b.feature = c.feature AND b.bin = c.bin AND b.ds = 202401
          WHERE c.ds <> 202401),
psi AS (SELECT feature, ds, sum(term) AS psi FROM terms GROUP BY ALL),
report AS (SELECT feature, 'psi_202401_' || CAST(ds AS VARCHAR) AS psi_between, psi AS psi_score FROM psi)
SELECT feature, ds, bin, cnt FROM counts
