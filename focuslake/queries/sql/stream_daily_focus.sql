with ends as (
    select distinct on (event_id) *
    from accepted_deliveries
    where event_type in ('pomodoro_finished', 'pomodoro_abandoned') and arrived_on - local_date <= 3
    order by arrived_on, line_no
)
select
    user_id, local_date, quadrant,
    sum(focused_secs)::bigint as focused_secs,
    count(*) filter (event_type = 'pomodoro_finished') as sessions_finished,
    count(*) filter (event_type = 'pomodoro_abandoned') as sessions_abandoned
from ends
group by all
