select
    horizon,
    count(event_id) as happened,
    count(*) filter (arrived_on <= horizon) as arrived,
    count(*) filter (arrived_on > horizon) as not_yet_arrived,
    coalesce(sum(focused_secs) filter (
        arrived_on > horizon and event_type in ('pomodoro_finished', 'pomodoro_abandoned')
    ), 0)::bigint as pending_focus_secs,
    count(distinct user_id) filter (arrived_on > horizon) as users_waiting
from (select distinct arrived_on as horizon from raw_events)
left join stage_events on local_date <= horizon
group by horizon
