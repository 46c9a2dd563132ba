with cells as (
    select 'device_events' as table_name, 'event_id' as column_name, 'unique' as check_name,
        event_id as value from device_events
    union all select 'device_tasks', 'task_id', 'unique', task_id from device_tasks
    union all select 'device_tasks', 'text', 'not_null', text from device_tasks
    union all select 'legacy_tasks', 'text', 'not_null', text from legacy_tasks
    union all select 'device_events', 'quadrant', 'not_null', quadrant from device_events
    union all select 'device_tasks', 'quadrant', 'accepted_values', quadrant from device_tasks
    union all select 'legacy_tasks', 'quadrant', 'accepted_values', quadrant from legacy_tasks
    union all select 'task_writes', 'quadrant', 'accepted_values', quadrant from task_writes
    union all select 'device_tasks', 'task_id', 'relationships', task_id from device_tasks
    union all select 'task_writes', 'id', 'relationships', id from task_writes
)
select *
from (select *, count(*) as row_count from cells group by all)
where case
    when value is null then check_name = 'not_null'
    when check_name = 'unique' then row_count > 1
    when check_name = 'accepted_values' then value not in (select quadrant from quadrants)
    when check_name = 'relationships' then value not in (select id from cloud_tasks)
end
