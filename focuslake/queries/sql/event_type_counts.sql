select
    user_id,
    ifnull(e.event_type, 'all') as event_type,
    count(*) as events,
    min(local_date) as first_day,
    max(local_date) as last_day,
    count(distinct local_date) as active_days
from stage_events_strict e
group by cube (user_id, e.event_type)
having count(*) > 0
