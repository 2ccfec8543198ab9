-- shift_days: every scored row's day key moved by -1 day
SELECT row_id, ds, strftime(strptime(ds, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS shifted FROM model_scores
