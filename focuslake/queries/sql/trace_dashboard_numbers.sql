with traced as (
    select
        'focused_secs' as metric, pomodoro_id as subject_id, s.quadrant,
        first(event_id order by e.focused_secs desc, event_id) as event_id,
        max(e.focused_secs) as amount
    from focus_sessions s
    join stage_events e using (user_id, pomodoro_id)
    where s.quadrant is not null and event_type in ('pomodoro_finished', 'pomodoro_abandoned')
    group by user_id, pomodoro_id, s.quadrant
    union all
    select 'task_days', task_id, d.quadrant, first(event_id order by occurred_at desc, event_id), 1
    from task_days d
    join stage_events e using (user_id, task_id)
    where local_date = plan_date and event_type like 'task%'
    group by user_id, task_id, plan_date, d.quadrant
    union all
    select metric, task_id, created_quadrant, first(event_id order by occurred_at, event_id), 1
    from (
        select
            user_id, task_id, created_quadrant, event_id, occurred_at,
            from_quadrant in ('do', 'delegate') and quadrant in ('schedule', 'eliminate') as down,
            unnest([
                if(event_type = 'task_created', 'urgent_tasks', null),
                if(down, 'downgraded', null),
                if(down and downgraded_within_72h, 'downgraded_within_72h', null),
                if(local_date > created_date, 'urgent_tasks_open_next_morning', null)
            ]) as metric
        from urgent_tasks
        join stage_events using (user_id, task_id)
    )
    where metric is not null
    group by user_id, task_id, created_quadrant, metric
)
select
    metric, event_id, e.user_id, subject_id, t.quadrant, amount::bigint as amount,
    arrived_on, line_no, source_file
from traced t
join stage_events e using (event_id)
join raw_events using (arrived_on, line_no)
