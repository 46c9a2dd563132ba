with chosen as (
    select distinct on (device_id)
        device_id, backup_id, event_count, content -> '$.tasks[*]' as tasks
    from backup_files
    join check_backup_files using (backup_id, device_id)
    where verdict = 'ok'
    order by uploaded_at desc, backup_id desc
),
entries as (
    select *, unnest(tasks) as task, generate_subscripts(tasks, 1) - 1 as place from chosen
)
select
    device_id, backup_id, place::int as list_pos,
    task ->> '$.id' as task_id,
    task ->> '$.text' as text,
    task ->> '$.quadrant' as quadrant,
    try_cast(task -> '$.done' as boolean) as done,
    try_cast(task ->> '$.date' as date) as plan_date,
    from_json(task -> '$.subtasks', '[{"id": "varchar", "text": "varchar", "done": "boolean"}]')
        as subtasks,
    try_cast(task ->> '$.created_at' as timestamptz) as created_at,
    try_cast(task ->> '$.completed_at' as timestamptz) as completed_at,
    event_count as log_events
from entries
union all by name
select *, (select count(*) from device_events e where e.device_id = t.device_id) as log_events
from device_tasks t
anti join chosen using (device_id)
