select * exclude (duplicate_rows_same_day) from data_quality_daily
