-- The tasks created as urgent, with the microseconds until their first downgrade.
select *, epoch_us(first_downgrade_at) - epoch_us(created_at) as micros
from dim_tasks
where created_urgent
