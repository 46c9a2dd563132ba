with stories as (
    select
        user_id,
        task_id,
        first(e order by occurred_at, event_id) filter (event_type = 'task_created') as made,
        list(e order by occurred_at desc, event_id) as newest_first,
        max(local_date) as last_day
    from stage_events e
    where task_id is not null
    group by all
)
select
    user_id,
    task_id,
    made is not null as has_create_event,
    made.occurred_at as created_at,
    made.local_date as created_date,
    made.quadrant as created_quadrant,
    made.quadrant in ('do', 'delegate') is true as created_urgent,
    coalesce([e.new_text for e in newest_first if e.event_type = 'task_edited'][1], made.task_text)
        as task_text,
    [e.quadrant for e in newest_first if e.event_type like 'task%'][1] as current_quadrant,
    coalesce(
        list_max([e.to_date for e in newest_first if e.event_type = 'task_carried_over']),
        made.task_date
    ) as planned_date,
    len([1 for e in newest_first if e.event_type = 'task_carried_over']) as carry_count,
    len([1 for e in newest_first if e.event_type = 'task_moved']) as move_count,
    [
        e.occurred_at for e in newest_first
        if e.from_quadrant in ('do', 'delegate') and e.quadrant in ('schedule', 'eliminate')
    ][-1] as first_downgrade_at,
    [
        if(e.event_type = 'task_completed', e.occurred_at, null) for e in newest_first
        if e.event_type in ('task_completed', 'task_reopened')
    ][1] as completed_at,
    [e.occurred_at for e in newest_first if e.event_type = 'task_deleted'][1] as deleted_at,
    if(deleted_at is null, if(completed_at is null, 'open', 'done'), 'deleted') as status,
    last_day > made.local_date as open_next_morning
from stories
