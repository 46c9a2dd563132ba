select distinct on (user_id, task_id, local_date)
    user_id, task_id, local_date as plan_date, quadrant
from stage_events e
where event_type like 'task%' and exists (
    select 1 from stage_events p
    where p.user_id = e.user_id and p.task_id = e.task_id and e.local_date = case p.event_type
        when 'task_created' then p.task_date when 'task_carried_over' then p.to_date
    end
)
order by occurred_at desc, event_id
