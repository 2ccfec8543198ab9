-- psi_all_sources: base month 202401, every source that passes its checks
WITH hist AS (SELECT ds, source, len(string_split(features, '_')) AS w, count(*) AS c
          FROM feature_snapshots WHERE features IS NOT NULL GROUP BY ALL),
one_width AS (SELECT ds, source, min(w) AS w FROM hist GROUP BY ALL HAVING count(*) = 1),
stored AS (SELECT DISTINCT ds, source_name AS source, feature_index AS feature, CAST(quantiles AS DOUBLE[]) AS bins FROM quantile_edges),
clash AS (SELECT DISTINCT ds, source FROM (SELECT ds, source, feature FROM stored GROUP BY ALL HAVING count(*) > 1)),
runs AS (SELECT o.source, o.ds AS base, o.w FROM one_width o WHERE o.ds = 202401 AND NOT EXISTS (SELECT 1 FROM clash x WHERE x.ds = o.ds AND x.source = o.source)),
comps AS (SELECT r.source, r.base, m.ds FROM runs r CROSS JOIN (SELECT CAST(strftime(DATE '2023-04-01' + INTERVAL (k) MONTH, '%Y%m') AS BIGINT) AS ds FROM range(0, 25) t(k)) m WHERE m.ds > r.base),
months AS (SELECT source, base, base AS ds FROM runs UNION ALL SELECT source, base, ds FROM comps),
rows_ AS (SELECT m.source, m.base, f.ds, f.features, unnest(range(0, r.w)) AS i
          FROM feature_snapshots f JOIN months m ON f.source = m.source AND f.ds = m.ds
          JOIN runs r ON r.source = m.source AND r.base = m.base),
long AS (SELECT source, base, ds, 'num' || i AS feature, CASE WHEN regexp_full_match(trim(string_split(features, '_')[i + 1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[i + 1], ' ') AS DOUBLE)) AS INTEGER) END AS value FROM rows_),
edges AS (SELECT source, ds AS base, feature, bins FROM stored),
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
SELECT feature AS feature_index, 'psi_' || CAST(base AS VARCHAR) || '_' || CAST(ds AS VARCHAR) AS psi_between, psi AS psi_score, CAST(base AS BIGINT) AS ds, source FROM result
