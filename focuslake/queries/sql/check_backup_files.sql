with judged as (
    select
        *,
        if(json_valid(content), content, null) as doc,
        case
            when doc is null then 'not_json'
            when (doc ->> '$.app') is distinct from 'task-planner' then 'wrong_app'
            when json_type(doc, '$.tasks') = 'ARRAY' and json_type(doc, '$.events') = 'ARRAY'
                then 'ok'
            else 'no_arrays'
        end as verdict
    from backup_files
)
select
    backup_id, device_id, verdict,
    if(verdict = 'ok', json_array_length(doc, '$.tasks'), null)::bigint as task_count,
    if(verdict = 'ok', json_array_length(doc, '$.events'), null)::bigint as event_count
from judged
