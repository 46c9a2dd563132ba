with contents as (
    select distinct * exclude (timestamp_repaired, arrived_on, line_no) from accepted_deliveries
),
copies as (
    select *, min(arrived_on) over (partition by event_id) as first_day from accepted_deliveries
)
select
    event_id,
    first(user_id order by arrived_on, line_no) as user_id,
    count(*) as copies,
    (select count(*) from contents v where v.event_id = c.event_id) as versions,
    min(arrived_on) as first_arrival,
    max(arrived_on) as last_arrival,
    count(*) filter (arrived_on > first_day + 3) as beyond_lookback
from copies c
group by event_id
having count(*) > 1
