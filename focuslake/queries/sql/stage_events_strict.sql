select distinct on (event_id)
    event_id, user_id, event_type, task_id, quadrant, from_quadrant, pomodoro_id, occurred_at,
    try_cast(day_text as date) as local_date,
    try_cast(if(is_end, focused, null) as int) as focused_secs,
    arrived_on, line_no
from schema_facts
where well_formed and zone is not null and local_date is not null
    and (not is_end or focused <= 2147483647)
order by arrived_on, line_no
