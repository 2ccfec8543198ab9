-- model_eval_report: segment rows plus the macro row
WITH pts AS (
  SELECT test_type, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL AND test_type IS NOT NULL GROUP BY ALL
),
tot AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY test_type) AS P, sum(neg) OVER (PARTITION BY test_type) AS N,
         count(*) OVER (PARTITION BY test_type) AS scores
  FROM pts WINDOW w AS (PARTITION BY test_type ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
seg AS (
  SELECT test_type,
         CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN 0.0
              ELSE sum(neg * (tp - pos) + neg * pos / 2.0) / (min(P) * min(N)) END AS auc,
         CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN -1.0
              ELSE greatest(max(tp / P - fp / N), 0.0) END AS ks
  FROM tot GROUP BY ALL
)
SELECT test_type, auc, ks, ks <> -1.0 AS counted FROM seg
UNION ALL
SELECT NULL, avg(auc), avg(ks), NULL FROM seg WHERE ks <> -1.0
