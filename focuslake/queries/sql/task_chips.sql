with cards as (
    select
        t.device_id,
        t.task_id,
        t.quadrant,
        count(d.seq) as sessions,
        ifnull(sum(d.secs), 0)::bigint as focus_secs,
        count(*) filter (e.event_type = 'task_carried_over') as carried,
        last(e.from_quadrant order by e.seq) filter (e.event_type = 'task_moved') as last_move_from
    from device_tasks t
    left join device_events e on e.device_id = t.device_id and e.task_id = t.task_id
    left join device_session_ends d on d.device_id = e.device_id and d.seq = e.seq
    group by all
)
select
    device_id, task_id, sessions, focus_secs,
    case
        when mins <= 0 then null
        when mins < 60 then format('{}m', mins)
        when mins % 60 = 0 then format('{}h', mins // 60)
        else format('{}h {}m', mins // 60, mins % 60)
    end as focus_label,
    carried, last_move_from,
    case (quadrant in ('do', 'delegate'))::int - (last_move_from in ('do', 'delegate'))::int
        when -1 then 'down' when 0 then 'right' when 1 then 'up'
    end as move_direction
from (select *, floor(focus_secs / 60 + 0.5)::bigint as mins from cards)
