-- expand_feature_columns: source geo (width 10)
SELECT ds, CASE WHEN regexp_full_match(trim(string_split(features, '_')[1], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[1], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[1], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[1], ' ') AS DOUBLE)) AS INTEGER) END AS num0, CASE WHEN regexp_full_match(trim(string_split(features, '_')[2], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[2], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[2], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[2], ' ') AS DOUBLE)) AS INTEGER) END AS num1, CASE WHEN regexp_full_match(trim(string_split(features, '_')[3], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[3], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[3], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[3], ' ') AS DOUBLE)) AS INTEGER) END AS num2, CASE WHEN regexp_full_match(trim(string_split(features, '_')[4], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[4], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[4], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[4], ' ') AS DOUBLE)) AS INTEGER) END AS num3, CASE WHEN regexp_full_match(trim(string_split(features, '_')[5], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[5], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[5], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[5], ' ') AS DOUBLE)) AS INTEGER) END AS num4, CASE WHEN regexp_full_match(trim(string_split(features, '_')[6], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[6], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[6], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[6], ' ') AS DOUBLE)) AS INTEGER) END AS num5, CASE WHEN regexp_full_match(trim(string_split(features, '_')[7], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[7], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[7], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[7], ' ') AS DOUBLE)) AS INTEGER) END AS num6, CASE WHEN regexp_full_match(trim(string_split(features, '_')[8], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[8], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[8], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[8], ' ') AS DOUBLE)) AS INTEGER) END AS num7, CASE WHEN regexp_full_match(trim(string_split(features, '_')[9], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[9], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[9], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[9], ' ') AS DOUBLE)) AS INTEGER) END AS num8, CASE WHEN regexp_full_match(trim(string_split(features, '_')[10], ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(string_split(features, '_')[10], ' ') AS DOUBLE) > -2147483649 AND TRY_CAST(trim(string_split(features, '_')[10], ' ') AS DOUBLE) < 2147483648 THEN CAST(trunc(TRY_CAST(trim(string_split(features, '_')[10], ' ') AS DOUBLE)) AS INTEGER) END AS num9
FROM feature_snapshots WHERE source = 'geo'
