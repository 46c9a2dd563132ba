with delays as (
    select source, user_id, (arrived_on - local_date)::int as delay_days,
        cume_dist() over (partition by source order by arrived_on - local_date) as share
    from stage_events
)
select
    source, delay_days, count(*) as events, count(distinct user_id) as users,
    delay_days > 0 as is_late, delay_days > 3 as beyond_lookback, max(share) as cumulative_share
from delays
group by source, delay_days
