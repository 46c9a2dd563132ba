with exits as (
    select
        created_quadrant,
        least(first_downgrade_at, completed_at, deleted_at, last_seen) as exit_at,
        exit_at is not distinct from first_downgrade_at as lowered,
        greatest(0, (epoch_us(exit_at) - epoch_us(created_at)) // 86400000000)::int as age_days
    from urgent_lags
    join (select user_id, max(occurred_at) as last_seen from stage_events group by all)
        using (user_id)
),
ages as (
    select
        created_quadrant,
        age_days,
        (
            select count(*) from exits o
            where o.created_quadrant = e.created_quadrant and o.age_days >= e.age_days
        ) as at_risk,
        count(*) filter (lowered) as downgraded,
        count(*) filter (not lowered) as censored
    from exits e
    group by created_quadrant, age_days
)
select *, (
    select product(1 - o.downgraded / o.at_risk) from ages o
    where o.created_quadrant = a.created_quadrant and o.age_days <= a.age_days
) as survival
from ages a
