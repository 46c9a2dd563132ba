with changes as (
    select *, lag(quadrant) over story as before
    from stage_events
    where event_type like 'task%'
    window story as (partition by user_id, task_id order by occurred_at, arrived_on, line_no)
),
stays as (
    select
        user_id, task_id, (row_number() over story)::int as stay_no, quadrant,
        occurred_at as valid_from, lead(occurred_at) over story as valid_to,
        case (quadrant in ('do', 'delegate'))::int - (before in ('do', 'delegate'))::int
            when -1 then 'down' when 0 then 'right' when 1 then 'up'
        end as direction
    from changes
    where quadrant is distinct from before
    window story as (partition by user_id, task_id order by occurred_at, arrived_on, line_no)
)
select s.*, count(e.event_id) as sessions, ifnull(sum(e.focused_secs), 0)::bigint as focused_secs
from stays s
left join stage_events e
    on e.user_id = s.user_id and e.task_id = s.task_id
    and e.event_type in ('pomodoro_finished', 'pomodoro_abandoned')
    and e.occurred_at >= valid_from and e.occurred_at < ifnull(valid_to, 'infinity')
group by all
