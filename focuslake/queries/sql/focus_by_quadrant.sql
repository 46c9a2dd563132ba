with amounts as (
    select user_id, unnest(['do', 'schedule', 'delegate', 'eliminate']) as quadrant
    from (select distinct user_id from stage_events)
    union all by name select * from daily_focus_metrics
    union all by name select user_id, quadrant, plan_date from task_days
),
cells as (
    select
        user_id, quadrant, sort_order,
        ifnull(sum(focused_secs), 0)::bigint as secs,
        ifnull(sum(sessions_finished), 0)::bigint as finished,
        ifnull(sum(sessions_abandoned), 0)::bigint as abandoned,
        count(plan_date) as listed
    from amounts
    join quadrants using (quadrant)
    group by all
),
totals as (
    select user_id, sum(secs) as all_secs, sum(listed) as all_listed from cells group by all
)
select
    user_id,
    quadrant,
    sort_order,
    secs as focused_secs,
    round(secs / 360) / 10 as focused_hours,
    round(10000 * secs / nullif(all_secs, 0)) / 10000 as focus_share,
    finished as sessions_finished,
    abandoned as sessions_abandoned,
    listed as task_days,
    round(10000 * listed / nullif(all_listed, 0)) / 10000 as list_share,
    round(1000 * secs * all_listed / nullif(all_secs * listed, 0)) / 1000 as focus_vs_list
from cells
join totals using (user_id)
