-- scan_feature_months: base 202401 and its comparison months, source app
SELECT user_id, features, ds FROM feature_snapshots WHERE source = 'app' AND ds IN (202401, 202402, 202403, 202404, 202405, 202406, 202407, 202408, 202409, 202410, 202411, 202412, 202501, 202502, 202503, 202504)
