select name as zone from pg_timezone_names() where name like '%/%' or name in ('UTC', 'GMT', 'ROC')
