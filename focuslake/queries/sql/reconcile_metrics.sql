with parts as (
    select user_id, map {
        'h1_total_focused_secs': focused_secs,
        'h1_focused_secs_' || quadrant: focused_secs,
        'h1_sessions_finished': sessions_finished,
        'h1_sessions_abandoned': sessions_abandoned::double
    } as entries
    from focus_by_quadrant
    union all
    select user_id, map {
        'h2_urgent_tasks': urgent_tasks,
        'h2_downgraded': downgraded,
        'h2_downgraded_within_72h': downgraded_within_72h,
        'h2_urgent_tasks_open_next_morning': urgent_tasks_open_next_morning,
        'h2_median_days_to_downgrade': median_days_to_downgrade
    }
    from downgrade_summary
),
model as (
    select user_id, entry.key as metric, sum(entry.value) as model_value
    from (select user_id, unnest(map_entries(entries)) as entry from parts)
    group by all
)
select
    user_id, metric, model_value, value as truth_value,
    ifnull(
        abs(round(1000 * model_value) - round(1000 * value)) <= 1,
        model_value is null and value is null
    ) as matches
from answer_key_summary
left join model using (user_id, metric)
