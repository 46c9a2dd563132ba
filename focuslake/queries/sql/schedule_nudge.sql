with facts as (
    select
        *,
        (
            select count(*) from device_tasks t
            where t.device_id = d.device_id and quadrant = 'schedule' and not done
                and plan_date = today
        ) as open_tasks,
        (
            select last(occurred_at order by seq) from device_events e
            where e.device_id = d.device_id and quadrant = 'schedule'
                and event_type in ('pomodoro_finished', 'pomodoro_abandoned', 'task_completed')
        ) as last_at
    from device_clocks d
)
select
    device_id, open_tasks, last_at,
    case
        when last_at is null then 'never'
        when captured_at > last_at + interval 36 hours then 'stale'
        else 'none'
    end as nudge,
    dayname(timezone(zone, last_at)) as last_weekday,
    lower(strftime(timezone(zone, last_at), '%-I:%M%p')) as last_time
from facts
where open_tasks > 0
