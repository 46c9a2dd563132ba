with matched as (
    select distinct on (session_id)
        s.* exclude (quadrant), list_pos, ifnull(s.quadrant, t.quadrant) as quadrant
    from legacy_sessions s
    left join converted_legacy_tasks t on t.device_id = s.device_id and t.text = s.task_text
    where started_at is not null and ended_at is not null
    order by (t.quadrant = s.quadrant) is true desc, list_pos
),
history (device_id, event_type, task_pos, session_id, quadrant, occurred_at, secs, rank) as (
    select device_id, 'task_created', list_pos, null, quadrant, created_at, null, [0, list_pos, 0]
    from converted_legacy_tasks
    union all
    select
        device_id, 'task_completed', list_pos, null, quadrant, completed_at, null, [0, list_pos, 1]
    from converted_legacy_tasks
    where completed_at is not null
    union all
    select
        device_id, 'pomodoro_started', list_pos, session_id, quadrant, started_at, null,
        [1, session_id, 0]
    from matched
    union all
    select
        device_id, if(completed, 'pomodoro_finished', 'pomodoro_abandoned'), list_pos, session_id,
        quadrant, ended_at, if(isfinite(duration_mins), floor(duration_mins * 60 + 0.5), 0),
        [1, session_id, 1]
    from matched
)
select
    device_id,
    row_number() over (partition by device_id order by occurred_at, rank) as seq,
    event_type, task_pos, session_id, quadrant, occurred_at,
    timezone(zone, occurred_at)::date as local_date,
    secs::bigint as focused_secs
from history
join device_clocks using (device_id)
