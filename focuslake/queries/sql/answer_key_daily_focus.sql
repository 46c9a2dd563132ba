select
    user_id, local_date, quadrant, sum(focused_secs)::bigint as focused_secs, count(*) as sessions
from stage_events_strict
where event_type in ('pomodoro_finished', 'pomodoro_abandoned')
group by all
