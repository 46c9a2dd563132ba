select
    ifnull(m.user_id, k.user_id) as user_id,
    ifnull(m.focus_date, k.local_date) as local_date,
    ifnull(m.quadrant, k.quadrant) as quadrant,
    m.focused_secs as model_secs, k.focused_secs as truth_secs,
    m.sessions as model_sessions, k.sessions as truth_sessions
from daily_focus_metrics m
full join answer_key_daily_focus k
    on m.user_id = k.user_id and m.focus_date = k.local_date
    and m.quadrant is not distinct from k.quadrant
where (model_secs = truth_secs and model_sessions = truth_sessions) is not true
