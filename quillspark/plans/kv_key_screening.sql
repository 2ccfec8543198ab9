-- kv_key_screening: AUC and KS of each key's value over all training rows, absent values being 0
WITH rows AS (
  SELECT row_id, any_value(label) AS label, any_value(libsvm_feature) AS libsvm_feature
  FROM kv_samples WHERE sample_set = 'train' AND label IS NOT NULL GROUP BY row_id
),
toks AS (
  SELECT row_id, label, unnest(string_split(libsvm_feature, ' ')) AS tok, generate_subscripts(string_split(libsvm_feature, ' '), 1) AS pos
  FROM rows
),
last AS (
  SELECT row_id, label, split_part(tok, ':', 1) AS key, arg_max(split_part(tok, ':', 2), pos) AS raw
  FROM toks WHERE len(string_split(tok, ':')) = 2 GROUP BY ALL
),
vals AS (
  SELECT row_id, label, key, coalesce(CASE WHEN raw IN ('0', '0.0') THEN 1e-6 WHEN regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(raw AS DOUBLE) END, 0) + 0.0 AS score FROM last
),
dense AS (
  SELECT k.key, r.label, coalesce(v.score, 0) AS score
  FROM (SELECT DISTINCT key FROM last) k CROSS JOIN rows r LEFT JOIN vals v ON v.key = k.key AND v.row_id = r.row_id
),
pts AS (SELECT key, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM dense GROUP BY ALL),
tot AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY key) AS P,
         sum(neg) OVER (PARTITION BY key) AS N, count(*) OVER (PARTITION BY key) AS scores
  FROM pts WINDOW w AS (PARTITION BY key ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT key, CAST(coalesce(sum(pos + neg) FILTER (WHERE score <> 0), 0) AS BIGINT) AS samples,
       CAST(coalesce(sum(pos) FILTER (WHERE score <> 0), 0) AS BIGINT) AS positives,
       CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN 0.0
            ELSE sum(neg * (tp - pos) + neg * pos / 2.0) / (min(P) * min(N)) END AS auc,
       CASE WHEN min(P) = 0 OR min(N) = 0 OR min(scores) = 1 THEN -1.0
            ELSE greatest(max(tp / P - fp / N), 0.0) END AS ks
FROM tot GROUP BY key
