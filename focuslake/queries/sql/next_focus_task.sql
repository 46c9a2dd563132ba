select distinct on (d.device_id)
    d.device_id, today, task_id, text, quadrant,
    (
        select count(*) from device_events e
        where e.device_id = d.device_id and event_type = 'pomodoro_started' and local_date = today
    ) as sessions_today,
    (
        select count(*) from device_tasks o
        where o.device_id = d.device_id and not o.done and o.plan_date < today
    ) as overdue_tasks
from device_clocks d
left join device_tasks t on t.device_id = d.device_id and plan_date = today and not done
order by quadrant = 'do' desc, list_pos, task_id
