-- split_packed_features: every row's slots
SELECT user_id, ds, source, string_split(features, '_') AS slots FROM feature_snapshots
