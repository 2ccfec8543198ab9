-- scan_feature_snapshot: month 202401, source app
SELECT user_id, features, ds FROM feature_snapshots WHERE ds = 202401 AND source = 'app'
