with lists as (
    select
        user_id,
        pomodoro_id,
        max(task_id) as task_id,
        max(ifnull(planned_secs, 0)) as planned_secs,
        list(e) filter (event_type = 'pomodoro_started') as starts,
        list(e) filter (event_type = 'pomodoro_finished') as finishes,
        list(e) filter (event_type = 'pomodoro_abandoned') as quits,
        list(e) filter (event_type in ('pomodoro_finished', 'pomodoro_abandoned')) as ends,
        list_sort(list(epoch_us(occurred_at)) filter (event_type = 'pomodoro_paused')) as stops,
        list_sort(list(epoch_us(occurred_at)) filter (event_type = 'pomodoro_resumed')) as resumes
    from stage_events e
    where pomodoro_id is not null
    group by all
)
select
    user_id,
    pomodoro_id,
    task_id,
    ifnull(list_max([e.quadrant for e in ends]), list_max([e.quadrant for e in starts]))
        as quadrant,
    ifnull(list_max([e.local_date for e in ends]), list_max([e.local_date for e in starts]))
        as focus_date,
    list_min([e.occurred_at for e in starts]) as started_at,
    list_max([e.occurred_at for e in ends]) as ended_at,
    if(ends is null, 'unfinished', if(finishes is null, 'abandoned', 'finished')) as outcome,
    list_max([e.focused_secs for e in ends]) as focused_secs,
    planned_secs,
    list_max([e.early for e in finishes]) as finished_early,
    list_max([e.reason for e in quits]) as abandon_reason,
    ifnull(len(stops), 0) as pauses,
    ifnull(list_sum([pair[2] - pair[1] for pair in list_zip(stops, resumes)]), 0) / 1e6
        as paused_secs,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 as wall_clock_secs,
    wall_clock_secs is not null as is_complete
from lists
