-- feature_vocabulary: training keys in code-point order numbered from 0
WITH toks AS (
  SELECT row_id, sample_set, label, unnest(string_split(libsvm_feature, ' ')) AS tok, generate_subscripts(string_split(libsvm_feature, ' '), 1) AS pos
  FROM kv_samples
),
pairs AS (
  SELECT row_id, sample_set, label, pos, split_part(tok, ':', 1) AS key, split_part(tok, ':', 2) AS raw
  FROM toks WHERE len(string_split(tok, ':')) = 2
),
last AS (SELECT row_id, key, arg_max(raw, pos) AS raw FROM pairs GROUP BY row_id, key)
, train_keys AS (SELECT DISTINCT key FROM pairs WHERE sample_set = 'train' AND label IS NOT NULL),
vocab AS (SELECT key, CAST(row_number() OVER (ORDER BY encode(key)) - 1 AS INTEGER) AS idx FROM train_keys)
SELECT key, idx FROM vocab
