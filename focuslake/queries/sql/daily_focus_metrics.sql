select
    user_id,
    focus_date,
    quadrant,
    focus_date::varchar || '|' || quadrant as day_quadrant_key,
    sum(s.focused_secs)::bigint as focused_secs,
    round(sum(s.focused_secs) / 6) / 10 as focused_minutes,
    count(*) as sessions,
    count(*) filter (outcome = 'finished') as sessions_finished,
    count(*) filter (outcome = 'abandoned') as sessions_abandoned
from focus_sessions s
where ended_at is not null
group by user_id, focus_date, quadrant
