with numbered as (
    select *, row_number() over (order by occurred_at, arrived_on, line_no) as place
    from stage_events_strict
),
urgent as (
    select distinct on (user_id, task_id) *
    from numbered
    where event_type = 'task_created' and quadrant in ('do', 'delegate') and task_id is not null
    order by place
),
fates as (
    select
        u.user_id,
        u.task_id,
        bool_or(e.local_date > u.local_date) as lasted,
        min(epoch_us(e.occurred_at) - epoch_us(u.occurred_at)) filter (
            e.event_type = 'task_moved'
            and e.from_quadrant in ('do', 'delegate') and e.quadrant in ('schedule', 'eliminate')
        ) as micros
    from urgent u
    left join numbered e on e.user_id = u.user_id and e.task_id = u.task_id and e.place > u.place
    group by all
),
facts as (
    select distinct user_id from numbered
    union all by name select * from fates
    union all by name
    select user_id, event_type, quadrant, focused_secs as secs
    from numbered semi join quadrants using (quadrant)
    where event_type in ('pomodoro_finished', 'pomodoro_abandoned')
),
metrics as (
    select user_id, map {
        'h1_total_focused_secs': ifnull(sum(secs), 0),
        'h1_focused_secs_do': ifnull(sum(secs) filter (quadrant = 'do'), 0),
        'h1_focused_secs_schedule': ifnull(sum(secs) filter (quadrant = 'schedule'), 0),
        'h1_focused_secs_delegate': ifnull(sum(secs) filter (quadrant = 'delegate'), 0),
        'h1_focused_secs_eliminate': ifnull(sum(secs) filter (quadrant = 'eliminate'), 0),
        'h1_sessions_finished': count(*) filter (event_type = 'pomodoro_finished'),
        'h1_sessions_abandoned': count(*) filter (event_type = 'pomodoro_abandoned'),
        'h2_urgent_tasks': count(task_id),
        'h2_downgraded': count(micros),
        'h2_downgraded_within_72h': count(*) filter (micros <= 72 * 3600e6),
        'h2_urgent_tasks_open_next_morning': count(*) filter (lasted),
        'h2_median_days_to_downgrade': round_even(median(micros) / 86400e3, 0) / 1000
    } as entries
    from facts
    group by user_id
)
select user_id, unnest(map_keys(entries)) as metric, unnest(map_values(entries))::double as value
from metrics
