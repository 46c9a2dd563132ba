select
    user_id, task_id, task_text, created_at, created_date, created_quadrant, first_downgrade_at,
    micros is not null as downgraded,
    round(micros / 36e6) / 100 as hours_to_downgrade,
    micros <= 72 * 3600e6 is true as downgraded_within_72h,
    open_next_morning, status
from urgent_lags
