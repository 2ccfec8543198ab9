-- kv_key_stats: key occurrence and value spellings, plus malformed tokens
WITH toks AS (
  SELECT row_id, sample_set, label, unnest(string_split(libsvm_feature, ' ')) AS tok, generate_subscripts(string_split(libsvm_feature, ' '), 1) AS pos
  FROM (SELECT DISTINCT * FROM kv_samples)
),
pairs AS (
  SELECT row_id, sample_set, label, pos, split_part(tok, ':', 1) AS key, split_part(tok, ':', 2) AS raw
  FROM toks WHERE len(string_split(tok, ':')) = 2
),
last AS (SELECT row_id, key, arg_max(raw, pos) AS raw FROM pairs GROUP BY row_id, key)
SELECT key, count(*) AS samples, count(*) FILTER (WHERE raw IN ('0', '0.0')) AS zero_literal,
       count(*) FILTER (WHERE raw NOT IN ('0', '0.0') AND regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(raw AS DOUBLE) = 0) AS other_zero,
       count(*) FILTER (WHERE NOT regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS non_numeric, CAST(0 AS BIGINT) AS malformed
FROM last GROUP BY key
UNION ALL
SELECT NULL, 0, 0, 0, 0, count(*) FROM toks WHERE tok <> '' AND len(string_split(tok, ':')) <> 2
