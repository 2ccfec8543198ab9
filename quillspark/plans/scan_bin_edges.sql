-- scan_bin_edges: partition (202401, app)
SELECT DISTINCT feature_index AS feature, CAST(quantiles AS DOUBLE[]) AS bins FROM quantile_edges WHERE ds = 202401 AND source_name = 'app'
