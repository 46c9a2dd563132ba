select
    arrived_on,
    count(*) as rows_received,
    count(*) filter (not good) as rows_quarantined,
    nullif(count(*) filter (good), 0) - count(distinct event_id) filter (good)
        as duplicate_rows_same_day,
    count(*) filter (good and local_date < arrived_on) as late_rows,
    count(*) filter (good and timestamp_repaired) as repaired_timestamps
from (select *, invalid_reason is null as good from typed_deliveries)
group by all
