with scopes as (
    select device_id, plan_date from device_tasks union select device_id, null from device_tasks
),
cells as (
    select *, unnest(['do', 'schedule', 'delegate', 'eliminate']) as quadrant from scopes
)
select
    c.*, label, urgent, important,
    count(*) filter (t.done) as done,
    count(t.task_id) as total,
    avg(t.done::int) as finish_rate
from cells c
join quadrants using (quadrant)
left join device_tasks t
    on t.device_id = c.device_id and t.quadrant = c.quadrant
    and t.plan_date = ifnull(c.plan_date, t.plan_date)
group by all
