-- segment_metrics_monthly: AUC, KS and rows per month and segment
WITH pts AS (
  SELECT month, test_type, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM (SELECT CAST(substr(ds, 1, 6) AS BIGINT) AS month, * FROM model_scores) WHERE label IS NOT NULL AND score IS NOT NULL AND test_type IS NOT NULL GROUP BY ALL
),
tot AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY month, test_type) AS P, sum(neg) OVER (PARTITION BY month, test_type) AS N,
         count(*) OVER (PARTITION BY month, test_type) AS scores
  FROM pts WINDOW w AS (PARTITION BY month, test_type ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
seg AS (
  SELECT month, test_type,
         CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN 0.0
              ELSE sum(neg * (tp - pos) + neg * pos / 2.0) / (min(P) * min(N)) END AS auc,
         CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN -1.0
              ELSE greatest(max(tp / P - fp / N), 0.0) END AS ks
  FROM tot GROUP BY ALL
)
, used AS (SELECT CAST(substr(ds, 1, 6) AS BIGINT) AS month, test_type, count(*) AS rows FROM model_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND test_type IS NOT NULL GROUP BY ALL)
SELECT month, test_type, auc, ks, rows FROM seg JOIN used USING (month, test_type)
