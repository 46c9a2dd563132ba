with days as (
    select *, focus_date - (isodow(focus_date) - 1)::int as week_start from daily_focus_metrics
),
totals as (
    select user_id, week_start, sum(focused_secs) as total from days group by all
)
select
    user_id,
    week_start,
    quadrant,
    sum(d.focused_secs)::bigint as focused_secs,
    round(sum(d.focused_secs) / 6) / 10 as focused_minutes,
    round(10000 * sum(d.focused_secs) / nullif(total, 0)) / 10000 as focus_share
from days d
join totals using (user_id, week_start)
group by user_id, week_start, quadrant, total
