select
    c.event_id as created_event_id, m.event_id as moved_event_id, user_id, task_id,
    c.occurred_at as created_at, m.occurred_at as moved_at, m.quadrant as to_quadrant,
    (epoch_us(m.occurred_at) - epoch_us(c.occurred_at)) / 3600e6 as lag_hours
from timely_events c
join timely_events m using (user_id, task_id)
where c.event_type = 'task_created' and c.quadrant in ('do', 'delegate')
    and m.from_quadrant in ('do', 'delegate') and m.quadrant in ('schedule', 'eliminate')
    and lag_hours between 0 and 72
