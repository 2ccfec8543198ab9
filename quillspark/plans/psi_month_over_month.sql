-- psi_month_over_month: each month against the month before, edges from the earlier month
WITH hist AS (SELECT ds, source, len(string_split(features, '_')) AS w, count(*) AS c
          FROM feature_snapshots WHERE features IS NOT NULL GROUP BY ALL),
modal AS (SELECT ds, source, w FROM (SELECT *, row_number() OVER (PARTITION BY ds, source ORDER BY c DESC, w) AS rn FROM hist) WHERE rn = 1),
runs AS (SELECT p.source, p.ds AS base, p.w FROM modal p JOIN (SELECT DISTINCT ds, source FROM feature_snapshots) m ON m.source = p.source AND m.ds = CAST(strftime(strptime(CAST(p.ds AS VARCHAR), '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS BIGINT)),
comps AS (SELECT source, base, CAST(strftime(strptime(CAST(base AS VARCHAR), '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS BIGINT) AS ds FROM runs),
months AS (SELECT source, base, base AS ds FROM runs UNION ALL SELECT source, base, ds FROM comps),
rows_ AS (SELECT m.source, m.base, f.ds, f.features, unnest(range(0, r.w)) AS i
          FROM feature_snapshots f JOIN months m ON f.source = m.source AND f.ds = m.ds
          JOIN runs r ON r.source = m.source AND r.base = m.base),
long AS (SELECT source, base, ds, 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM rows_),
edges AS (SELECT source, base, feature, coalesce(list(CAST(value AS DOUBLE) ORDER BY k) FILTER (WHERE k IS NOT NULL), CAST([] AS DOUBLE[])) AS bins FROM (
         SELECT source, base, feature, value, k FROM (
           SELECT source, base, feature, value, row_number() OVER (PARTITION BY source, base, feature ORDER BY value) AS rn,
                  count(value) OVER (PARTITION BY source, base, feature) AS n
           FROM long WHERE ds = base AND value IS NOT NULL) CROSS JOIN range(1, 10) t(k) WHERE rn = (k * n + 9) // 10
         UNION ALL SELECT DISTINCT source, base, feature, NULL, NULL FROM long WHERE ds = base) GROUP BY ALL),
binned AS (SELECT l.source, l.base, l.ds, l.feature,
                  CASE WHEN l.value IS NULL OR e.bins IS NULL THEN 'Missing'
                       ELSE 'bin_' || CAST(coalesce(list_position(list_transform(e.bins, lambda b: b > l.value), true) - 1, len(e.bins)) AS VARCHAR) END AS bin
           FROM long l LEFT JOIN edges e USING (source, base, feature)),
counts AS (SELECT source, base, feature, ds, bin, count(*) AS cnt FROM binned GROUP BY ALL),
shares AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY source, base, feature, ds) AS ratio FROM counts),
terms AS (SELECT c.source, c.base, c.feature, c.ds, sum((b.ratio - c.ratio) * ln(b.ratio / c.ratio)) AS psi
          FROM shares c JOIN shares b ON b.source = c.source AND b.base = c.base AND b.feature = c.feature
                                      AND b.bin = c.bin AND b.ds = c.base
          WHERE c.ds <> c.base GROUP BY ALL),
feats AS (SELECT DISTINCT source, base, feature FROM long WHERE ds = base),
result AS (SELECT f.source, f.base, f.feature, c.ds, t.psi FROM feats f JOIN comps c USING (source, base)
           LEFT JOIN terms t USING (source, base, feature, ds))
SELECT source, feature, ds, psi AS psi_score FROM result
