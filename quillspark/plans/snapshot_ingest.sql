-- snapshot_ingest: per partition rows, modal width, rows breaking it, and late rows
WITH hist AS (SELECT ds, source, len(string_split(features, '_')) AS w, count(*) AS c
              FROM feature_snapshots WHERE features IS NOT NULL GROUP BY ALL),
modal AS (SELECT ds, source, w FROM (SELECT *, row_number() OVER (PARTITION BY ds, source ORDER BY c DESC, w) AS rn FROM hist) WHERE rn = 1)
SELECT f.ds, f.source, count(*) AS rows, CAST(max(m.w) AS INTEGER) AS width,
       count(*) FILTER (WHERE f.features IS NULL OR m.w IS NULL OR len(string_split(f.features, '_')) <> m.w) AS bad_rows,
       count(*) FILTER (WHERE f.etl_time > CAST(strptime(CAST(f.ds AS VARCHAR), '%Y%m') + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)) AS late_rows
FROM feature_snapshots f LEFT JOIN modal m USING (ds, source) GROUP BY f.ds, f.source
