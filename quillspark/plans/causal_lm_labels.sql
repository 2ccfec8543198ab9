-- causal_lm_labels: train blocks with labels equal to input ids
WITH lines AS (
  SELECT split, doc_id, line_no, regexp_replace(text, '\r$', '') AS text,
         CAST(row_number() OVER (PARTITION BY split ORDER BY doc_id, line_no) - 1 AS BIGINT) AS position
  FROM text_corpus WHERE text IS NOT NULL AND split IN ('train', 'eval')
),
toks AS (
  SELECT split, doc_id, line_no, position, unnest(list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda t: t <> '')) AS token,
         generate_subscripts(list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda t: t <> ''), 1) AS tpos
  FROM lines
),
ids AS (
  SELECT split, doc_id, line_no, position, 0 AS tpos, 1 AS id FROM lines
  UNION ALL
  SELECT t.split, t.doc_id, t.line_no, t.position, t.tpos, coalesce(v.token_id, 0) FROM toks t LEFT JOIN token_vocab v ON v.token = t.token
),
per_line AS (SELECT split, doc_id, line_no, position, list(CAST(id AS INTEGER) ORDER BY tpos) AS input_ids FROM ids GROUP BY ALL),
groups AS (SELECT split, position // 1000 AS pack_group, list(CAST(id AS INTEGER) ORDER BY position, tpos) AS ids FROM ids GROUP BY ALL),
blocks AS (
  SELECT split, CAST(pack_group AS BIGINT) AS pack_group, CAST(b AS INTEGER) AS block_no, list_slice(ids, b * 32 + 1, b * 32 + 32) AS input_ids
  FROM (SELECT *, unnest(range(0, len(ids) // 32)) AS b FROM groups WHERE len(ids) >= 32)
)
SELECT pack_group, block_no, input_ids, input_ids AS labels FROM blocks WHERE split = 'train'
