-- train_validation_split: seeded hold-out flag of distinct training samples
SELECT DISTINCT row_id, CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 = 0 AS held_out
FROM kv_samples WHERE sample_set = 'train' AND label IS NOT NULL
