-- sparse_vectors: vocabulary-wide sparse vector of every distinct sample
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
, ids AS (SELECT DISTINCT row_id FROM kv_samples),
vals AS (SELECT l.row_id, v.idx, CASE WHEN l.raw IN ('0', '0.0') THEN 1e-6 WHEN regexp_full_match(l.raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(l.raw AS DOUBLE) <> 0 THEN TRY_CAST(l.raw AS DOUBLE) END AS value FROM last l JOIN vocab v USING (key)),
kept AS (SELECT * FROM vals WHERE value IS NOT NULL)
SELECT i.row_id, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       coalesce(list(k.idx ORDER BY k.idx) FILTER (WHERE k.idx IS NOT NULL), []) AS indices,
       coalesce(list(k.value ORDER BY k.idx) FILTER (WHERE k.idx IS NOT NULL), []) AS "values"
FROM ids i LEFT JOIN kept k USING (row_id) GROUP BY i.row_id
