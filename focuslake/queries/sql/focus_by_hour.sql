with ends as (
    select device_id, secs, hour(timezone(zone, occurred_at - to_seconds(secs))) as began
    from device_session_ends
    join device_clocks using (device_id)
)
select
    device_id,
    hour_of_day::int as hour_of_day,
    sum(if(began = hour_of_day, secs, 0))::bigint as focused_secs,
    floor(focused_secs / 60 + 0.5)::bigint as focus_mins
from (select *, unnest(range(24)) as hour_of_day from ends)
group by 1, 2
