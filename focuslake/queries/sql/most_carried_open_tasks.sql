select
    user_id,
    row_number() over (
        partition by user_id order by carry_count desc, task_text nulls last, task_id
    )::int as place,
    task_id, task_text, current_quadrant, carry_count
from dim_tasks
where status = 'open' and carry_count > 2
qualify place < 4
