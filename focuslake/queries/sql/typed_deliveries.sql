-- Every delivered line, typed, with the first rule that it does not keep.
with typed as (
    select
        *,
        try_cast(day_text as date) as local_date,
        try_cast(date_text as date) as task_date,
        try_cast(from_text as date) as from_date,
        try_cast(to_text as date) as to_date,
        try_cast(regexp_extract(planned_text, '^-?\d+$') as int) as planned_secs,
        try_cast(regexp_extract(focused_text, '^-?\d+$') as int) as focused_secs
    from event_facts
),
judged as (
    select *, [
        ('invalid event_id', id_shaped is true),
        ('unsupported schema_version',
            (doc -> '$.schema_version')::varchar is not distinct from '1'),
        ('unknown event_type', type_known is true),
        ('unknown quadrant', quadrant_known),
        ('unknown from_quadrant', from_known),
        ('missing timezone', length(timezone) > 0 is true),
        ('unparseable occurred_at', time_shaped is true),
        ('invalid local_date', day_shaped is true),
        ('unknown source', source_known is true),
        ('task event without task or quadrant', is_focus or task_id || quadrant is not null),
        ('move without a real from_quadrant',
            event_type != 'task_moved' or from_quadrant != quadrant is true),
        ('from_quadrant on a non-move', event_type = 'task_moved' or from_quadrant is null),
        ('focus event without pomodoro_id', not is_focus or pomodoro_id is not null),
        ('created without text or date',
            event_type != 'task_created' or task_text || date_text is not null),
        ('carry without dates',
            event_type != 'task_carried_over' or from_text || to_text is not null),
        ('session end without durations', not is_end or focused_text || planned_text is not null),
        ('unknown timezone', zone is not null),
        ('uncastable occurred_at', occurred_at is not null),
        ('uncastable local_date', local_date is not null),
        ('uncastable date', task_date::varchar is not distinct from date_text),
        ('uncastable from_date', from_date::varchar is not distinct from from_text),
        ('uncastable to_date', to_date::varchar is not distinct from to_text),
        ('uncastable planned_secs', planned_text is null or planned_secs is not null),
        ('uncastable focused_secs', focused_text is null or focused_secs is not null),
        ('uncastable early', early_text in ('true', 'false'))
    ] as rules
    from typed
)
select
    event_id, user_id, event_type, task_id, quadrant, from_quadrant, pomodoro_id, occurred_at,
    local_date, timezone, source, not has_offset as timestamp_repaired, task_text, task_date,
    old_text, new_text, from_date, to_date, planned_secs, focused_secs,
    early_text = 'true' as early, reason, arrived_on, line_no, body,
    [rule[1] for rule in rules if not rule[2]][1] as invalid_reason
from judged
