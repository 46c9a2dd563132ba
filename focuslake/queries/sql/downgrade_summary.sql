with counts as (
    select
        user_id,
        count(task_id) as urgent,
        count(micros) as lowered,
        count(*) filter (micros <= 72 * 3600e6) as quick,
        count(*) filter (open_next_morning) as lasted,
        median(micros) as middle
    from (select distinct user_id from stage_events)
    left join urgent_lags using (user_id)
    group by all
)
select
    user_id,
    urgent as urgent_tasks,
    lowered as downgraded,
    quick as downgraded_within_72h,
    lasted as urgent_tasks_open_next_morning,
    round(10000 * lowered / nullif(urgent, 0)) / 10000 as downgrade_rate,
    round(10000 * quick / nullif(urgent, 0)) / 10000 as downgrade_rate_within_72h,
    round(10000 * lowered / nullif(lasted, 0)) / 10000 as downgrade_rate_among_open_next_morning,
    round(middle / 86400e3) / 1000 as median_days_to_downgrade
from counts
