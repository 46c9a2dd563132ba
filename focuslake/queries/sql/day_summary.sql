with facts as (
    select device_id, plan_date as summary_date, done from device_tasks
    union all by name select device_id, local_date as summary_date, event_type from device_events
    union all by name
    select device_id, local_date as summary_date, quadrant, sum(secs) as secs, min(seq) as seq
    from device_session_ends
    group by all
),
days as (
    select
        device_id,
        summary_date,
        strftime(summary_date, '%a · %b %d') as day_label,
        count(done) as tasks_total,
        count(*) filter (done) as tasks_done,
        count(*) filter (event_type = 'pomodoro_started') as sessions_started,
        floor(ifnull(sum(secs), 0) / 60 + 0.5)::bigint as focus_mins,
        first(quadrant order by secs desc nulls last, seq) as leader,
        max(secs) / sum(secs) as share
    from facts
    group by all
)
select
    * exclude (leader, share),
    if(focus_mins > 0 and share >= 0.5, leader, null) as top_quadrant,
    if(focus_mins > 0, share, null) as top_share
from days
