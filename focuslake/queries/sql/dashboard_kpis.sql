with totals as (
    select
        user_id,
        floor(sum(focused_secs) / 3600 + 0.5)::bigint as focus_hours,
        sum(sessions_finished + sessions_abandoned)::bigint as sessions,
        sum(sessions_abandoned) / nullif(sessions, 0) as abandon_share,
        max(focus_vs_list) filter (quadrant = 'do') as do_focus_vs_list
    from focus_by_quadrant
    group by user_id
)
select
    user_id,
    (select min(focus_date) from daily_focus_metrics d where d.user_id = t.user_id) as first_day,
    (select max(focus_date) from daily_focus_metrics d where d.user_id = t.user_id) as last_day,
    t.* exclude (user_id),
    downgraded, downgraded_within_72h, downgrade_rate_among_open_next_morning,
    median_days_to_downgrade
from totals t
join downgrade_summary using (user_id)
