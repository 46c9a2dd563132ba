-- Each delivered line's values as text.
with bodies as (
    select *, if(json_valid(body), body, 'null')::json as doc from raw_events
)
select
    arrived_on, line_no, user_id, body, doc,
    doc ->> '$.event_id' as event_id,
    doc ->> '$.event_type' as event_type,
    doc ->> '$.task_id' as task_id,
    doc ->> '$.quadrant' as quadrant,
    doc ->> '$.from_quadrant' as from_quadrant,
    doc ->> '$.pomodoro_id' as pomodoro_id,
    doc ->> '$.occurred_at' as time_text,
    doc ->> '$.local_date' as day_text,
    doc ->> '$.timezone' as timezone,
    doc ->> '$.source' as source,
    doc ->> '$.payload.text' as task_text,
    doc ->> '$.payload.date' as date_text,
    doc ->> '$.payload.old_text' as old_text,
    doc ->> '$.payload.new_text' as new_text,
    doc ->> '$.payload.from_date' as from_text,
    doc ->> '$.payload.to_date' as to_text,
    doc ->> '$.payload.planned_secs' as planned_text,
    doc ->> '$.payload.focused_secs' as focused_text,
    doc ->> '$.payload.early' as early_text,
    doc ->> '$.payload.reason' as reason
from bodies
