select
    focus_sessions.*,
    task_text,
    created_quadrant as task_created_quadrant,
    round(focused_secs / 6) / 10 as focused_minutes
from focus_sessions
left join dim_tasks using (user_id, task_id)
