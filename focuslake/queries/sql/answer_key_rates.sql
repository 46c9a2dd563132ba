with metrics as (
    select user_id, map(list(metric[4:]), list(value)) as m from answer_key_summary group by all
),
totals as (
    select
        *,
        nullif(m['total_focused_secs'], 0) as secs,
        nullif(m['sessions_finished'] + m['sessions_abandoned'], 0) as sessions,
        nullif(m['urgent_tasks'], 0) as urgent,
        nullif(m['urgent_tasks_open_next_morning'], 0) as lasted
    from metrics
)
select
    user_id,
    ifnull(round_even(1e4 * m['focused_secs_do'] / secs, 0) / 1e4, 0) as do_share,
    ifnull(round_even(1e4 * m['focused_secs_schedule'] / secs, 0) / 1e4, 0) as schedule_share,
    ifnull(round_even(1e4 * m['focused_secs_delegate'] / secs, 0) / 1e4, 0) as delegate_share,
    ifnull(round_even(1e4 * m['focused_secs_eliminate'] / secs, 0) / 1e4, 0) as eliminate_share,
    round_even(1e3 * m['focused_secs_do'] / nullif(m['focused_secs_schedule'], 0), 0) / 1e3
        as do_vs_schedule,
    round_even(1e4 * m['sessions_abandoned'] / sessions, 0) / 1e4 as abandon_rate,
    round_even(1e4 * m['downgraded'] / urgent, 0) / 1e4 as downgrade_rate,
    round_even(1e4 * m['downgraded_within_72h'] / urgent, 0) / 1e4 as downgrade_rate_within_72h,
    round_even(1e4 * m['downgraded'] / lasted, 0) / 1e4 as downgrade_rate_among_open_next_morning
from totals
