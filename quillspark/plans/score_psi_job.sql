-- score_psi_job: score PSI per segment, base 202401, months up to 202412
WITH s AS (SELECT test_type, CAST(substr(ds, 1, 6) AS BIGINT) AS month, score FROM model_scores
           WHERE test_type IS NOT NULL AND CAST(substr(ds, 1, 6) AS BIGINT) BETWEEN 202401 AND 202412),
ranked AS (SELECT test_type, score, row_number() OVER (PARTITION BY test_type ORDER BY score) AS rn,
                  count(*) OVER (PARTITION BY test_type) AS n FROM s WHERE month = 202401 AND score IS NOT NULL),
edges AS (SELECT test_type, list(score ORDER BY k) AS bins FROM ranked CROSS JOIN range(1, 10) t(k)
          WHERE rn = (k * n + 9) // 10 GROUP BY ALL),
binned AS (SELECT s.test_type, s.month,
                  CASE WHEN s.score IS NULL THEN 'Missing'
                       ELSE 'bin_' || CAST(coalesce(list_position(list_transform(coalesce(e.bins, CAST([] AS DOUBLE[])), lambda b: b > s.score), true) - 1,
                                                    len(coalesce(e.bins, CAST([] AS DOUBLE[])))) AS VARCHAR) END AS bin
           FROM s LEFT JOIN edges e USING (test_type)),
c AS (SELECT test_type, month, bin, count(*) AS cnt FROM binned GROUP BY ALL),
sh AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY test_type, month) AS ratio FROM c),
psi AS (SELECT x.test_type, x.month, sum((b.ratio - x.ratio) * ln(b.ratio / x.ratio)) AS psi_score
        FROM sh x JOIN sh b ON b.test_type = x.test_type AND b.bin = x.bin AND b.month = 202401
        WHERE x.month > 202401 GROUP BY ALL),
present AS (SELECT DISTINCT test_type, month FROM s WHERE month > 202401)
SELECT p.test_type, p.month, psi.psi_score FROM present p
LEFT JOIN psi USING (test_type, month)
