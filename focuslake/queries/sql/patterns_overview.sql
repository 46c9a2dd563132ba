with made as (
    select device_id, task_id, min(seq) as since, arg_max(occurred_at, seq) as made_at
    from device_events
    where event_type = 'task_created' and quadrant in ('do', 'delegate') and task_id is not null
        and payload.quadrant_inferred is not true
    group by all
),
lags as (
    select m.device_id, (epoch_us(arg_min(occurred_at, seq)) - epoch_us(made_at)) / 86400e6 as days
    from made m
    left join device_events e
        on e.device_id = m.device_id and e.task_id = m.task_id and seq > since
        and event_type = 'task_moved' and from_quadrant in ('do', 'delegate')
        and ifnull(quadrant, '') not in ('do', 'delegate')
    group by m.device_id, m.task_id, made_at
),
facts as (
    select device_id, local_date from device_events
    union all by name select device_id, event_type, quadrant, secs from device_session_ends
    union all by name select device_id, days, true as urgent from lags
),
totals as (
    select
        device_id,
        ifnull(sum(secs), 0) as secs,
        ifnull(sum(secs) filter (quadrant = 'do'), 0) as do_secs,
        ifnull(sum(secs) filter (quadrant = 'schedule'), 0) as schedule_secs,
        count(*) filter (event_type = 'pomodoro_finished') as sessions_finished,
        count(*) filter (event_type = 'pomodoro_abandoned') as sessions_abandoned,
        count(urgent) as urgent_created,
        count(days) as downgraded,
        count(*) filter (days <= 3) as within_3_days,
        list(days order by days nulls last)[count(days) // 2 + 1] as median_days,
        count(distinct local_date) as active_days
    from facts
    group by device_id
)
select
    device_id,
    floor(secs / 60 + 0.5)::bigint as total_focus_mins,
    sessions_finished,
    sessions_abandoned,
    if(secs = 0, 0, do_secs / secs) as do_share,
    if(secs = 0, 0, schedule_secs / secs) as schedule_share,
    if(schedule_share > 0, do_secs / schedule_secs, null) as do_vs_schedule,
    do_vs_schedule >= 1.5 is true as unbalanced,
    urgent_created, downgraded, within_3_days, median_days, active_days
from totals
