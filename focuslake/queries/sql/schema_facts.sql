-- Whether each line keeps the full schema, leaving aside the offset of its time.
with numbers as (
    select
        *,
        try_cast((doc -> '$.schema_version')::varchar as double) as version,
        try_cast((doc -> '$.payload.planned_secs')::varchar as double) as planned,
        try_cast((doc -> '$.payload.focused_secs')::varchar as double) as focused,
        json_keys(doc, '$.payload') as payload_keys,
        '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}' as id_shape
    from event_facts
)
select *, coalesce(
    list_sort(json_keys(doc)) = [
        'event_id', 'event_type', 'from_quadrant', 'local_date', 'occurred_at', 'payload',
        'pomodoro_id', 'quadrant', 'schema_version', 'source', 'task_id', 'timezone'
    ]
    and version = 1 and id_shaped and type_known and source_known
    and regexp_full_match(task_id, id_shape) is not false
    and regexp_full_match(pomodoro_id, id_shape) is not false
    and quadrant_known is not false and from_known is not false
    and json_type(doc, '$.payload') = 'OBJECT'
    and time_shaped and occurred_at is not null and day_shaped
    and json_type(doc, '$.timezone') = 'VARCHAR' and timezone != ''
    and (from_quadrant is not null) = (event_type = 'task_moved')
    and (pomodoro_id is not null) = is_focus
    and (is_focus or task_id || quadrant is not null)
    and case
        when event_type = 'task_created' then json_type(doc, '$.payload.text') = 'VARCHAR'
            and task_text != '' and regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
        when event_type = 'task_edited' then payload_keys @> ['old_text', 'new_text']
        when event_type = 'task_carried_over' then payload_keys @> ['from_date', 'to_date']
        when event_type = 'pomodoro_started' then planned = abs(floor(planned))
        when is_end then planned = abs(floor(planned)) and focused = abs(floor(focused))
        else true
    end,
    false
) as well_formed
from numbers
