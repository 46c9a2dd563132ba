select 'carries_move_forward' as check_name, user_id, event_id as subject_id, 'error' as severity
from stage_events where event_type = 'task_carried_over' and not to_date > from_date
union all
select 'local_date_matches_timezone', user_id, event_id, 'error'
from stage_events where local_date != timezone(timezone, occurred_at)::date
union all
select 'focus_not_over_planned', user_id, pomodoro_id, 'error'
from focus_sessions where planned_secs < focused_secs
union all
select 'focus_not_over_wall_clock', user_id, pomodoro_id, 'error'
from focus_sessions where is_complete and focused_secs - wall_clock_secs > 1
union all
select 'sessions_have_start_and_end', user_id, pomodoro_id, 'warn'
from focus_sessions where not is_complete
union all
select 'task_events_have_create', user_id, task_id, 'warn'
from dim_tasks where not has_create_event
