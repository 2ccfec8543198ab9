-- encode_kv_values: numeric values in drop mode
WITH toks AS (
  SELECT row_id, sample_set, label, unnest(string_split(libsvm_feature, ' ')) AS tok, generate_subscripts(string_split(libsvm_feature, ' '), 1) AS pos
  FROM kv_samples
),
pairs AS (
  SELECT row_id, sample_set, label, pos, split_part(tok, ':', 1) AS key, split_part(tok, ':', 2) AS raw
  FROM toks WHERE len(string_split(tok, ':')) = 2
),
last AS (SELECT row_id, key, arg_max(raw, pos) AS raw FROM pairs GROUP BY row_id, key)
SELECT row_id, key, value FROM (SELECT row_id, key, CASE WHEN raw IN ('0', '0.0') THEN 1e-6 WHEN regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(raw AS DOUBLE) <> 0 THEN TRY_CAST(raw AS DOUBLE) END AS value FROM last) WHERE value IS NOT NULL
