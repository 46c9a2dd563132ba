with facts as (
    select *, focus_date as day from daily_focus_metrics where quadrant is not null
    union all by name select user_id, plan_date as day, quadrant, 1 as listed from task_days
    union all by name select *, created_date as day from urgent_tasks
),
dated as (
    select *, day + (7 - isodow(day))::int as week_ending from facts
),
weeks as (
    select
        user_id,
        week_ending,
        ifnull(sum(focused_secs), 0) as all_secs,
        count(listed) as all_listed,
        ifnull(sum(sessions_finished), 0)::bigint as sessions_finished,
        ifnull(sum(sessions_abandoned), 0)::bigint as sessions_abandoned,
        count(created_at) as urgent_created,
        count(*) filter (downgraded) as downgraded,
        count(*) filter (downgraded_within_72h) as downgraded_within_72h,
        count(*) filter (open_next_morning) as open_next_morning
    from dated
    group by all
),
cells as (
    select user_id, week_ending, quadrant, sum(focused_secs) as secs, count(listed) as listed
    from dated
    group by all
)
select
    user_id,
    strftime(week_ending, '%G-W%V') as week,
    quadrant,
    week_ending,
    round_even(ifnull(secs, 0) / 360, 0) / 10 as focus_hours,
    round_even(1000 * ifnull(secs, 0) / nullif(all_secs, 0), 0) / 1000 as share_of_focus,
    round_even(1000 * ifnull(listed, 0) / nullif(all_listed, 0), 0) / 1000 as share_of_list,
    round_even(all_secs / 360, 0) / 10 as week_focus_hours,
    sessions_finished, sessions_abandoned, urgent_created, downgraded, downgraded_within_72h,
    open_next_morning
from (select *, unnest(['do', 'schedule', 'delegate', 'eliminate']) as quadrant from weeks)
left join cells using (user_id, week_ending, quadrant)
