-- First-version tasks in the current format, apart from their new ids.
select
    device_id,
    list_pos,
    text,
    if(t.quadrant in (select quadrant from quadrants), t.quadrant, 'eliminate') as quadrant,
    t.done is true as done,
    ifnull(plan_date, timezone(zone, ifnull(t.created_at, captured_at))::date) as plan_date,
    ifnull(t.created_at, captured_at) as created_at,
    if(t.done, completed_at, null) as completed_at,
    ifnull(len(subtasks), 0)::int as subtasks_total,
    ifnull(len([1 for item in subtasks if item.done]), 0)::int as subtasks_done
from legacy_tasks t
join device_clocks using (device_id)
where device_id in (select device_id from legacy_sessions) or device_id in (
    select device_id from legacy_tasks
    where regexp_full_match(text, 'Sample task [1-4]') is not true
)
