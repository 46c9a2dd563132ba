select
    device_id,
    task_id,
    ifnull(len(t.subtasks), 0)::int as subtasks_total,
    ifnull(len([1 for item in t.subtasks if item.done]), 0)::int as subtasks_done,
    subtasks_total > 0 and subtasks_done = subtasks_total as all_done,
    [item.text for item in t.subtasks if item.done is not true][1] as next_subtask,
    case
        when all_done and not t.done then 'complete'
        when t.done and not all_done and list_bool_and([item.done is true for item in s.subtasks])
            then 'reopen'
        else 'none'
    end as action
from device_tasks t
left join sync_snapshots s using (device_id, task_id)
