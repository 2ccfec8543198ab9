-- filter_periods: scored rows of three days
SELECT row_id, test_type, label, score, ds FROM model_scores WHERE ds IN ('20240101', '20240229', '20250630')
