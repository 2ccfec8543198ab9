-- score_lift_table: gains per segment and score decile
WITH s AS (SELECT test_type, label, score FROM model_scores WHERE test_type IS NOT NULL AND label IS NOT NULL AND score IS NOT NULL),
ranked AS (SELECT test_type, score, row_number() OVER (PARTITION BY test_type ORDER BY score) AS rn, count(*) OVER (PARTITION BY test_type) AS n FROM s),
edges AS (SELECT test_type, k, score AS edge FROM ranked CROSS JOIN range(1, 10) t(k) WHERE rn = (k * n + 9) // 10),
banded AS (SELECT s.*, CAST((SELECT count(*) FROM edges e WHERE e.test_type = s.test_type AND e.edge <= s.score) AS INTEGER) AS band FROM s),
bands AS (SELECT test_type, band, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives, min(score) AS min_score, max(score) AS max_score FROM banded GROUP BY ALL),
tot AS (SELECT *, sum(positives) OVER (PARTITION BY test_type) AS p, sum(rows) OVER (PARTITION BY test_type) AS n,
               sum(positives) OVER (PARTITION BY test_type ORDER BY band DESC) AS upper FROM bands)
SELECT test_type, band, rows, positives, min_score, max_score, positives / rows AS positive_rate,
       CASE WHEN p > 0 THEN positives / rows / (p / n) END AS lift, CASE WHEN p > 0 THEN upper / p END AS capture
FROM tot
