-- ks: one-sided KS of the whole scored table
WITH pts AS (
  SELECT g, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM (SELECT 0 AS g, * FROM model_scores) WHERE label IS NOT NULL AND score IS NOT NULL  GROUP BY ALL
),
tot AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY g) AS P, sum(neg) OVER (PARTITION BY g) AS N,
         count(*) OVER (PARTITION BY g) AS scores
  FROM pts WINDOW w AS (PARTITION BY g ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
seg AS (
  SELECT g,
         CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN 0.0
              ELSE sum(neg * (tp - pos) + neg * pos / 2.0) / (min(P) * min(N)) END AS auc,
         CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN -1.0
              ELSE greatest(max(tp / P - fp / N), 0.0) END AS ks
  FROM tot GROUP BY ALL
)
SELECT ks FROM seg
