with cells as (
    select
        user_id, task_id, has_create_event,
        strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%SZ') as created_at,
        created_date, task_text, current_quadrant, planned_date, carry_count,
        strftime(timezone('UTC', first_downgrade_at), '%Y-%m-%dT%H:%M:%SZ') as first_downgrade_at,
        strftime(timezone('UTC', completed_at), '%Y-%m-%dT%H:%M:%SZ') as completed_at,
        status, open_next_morning
    from dim_tasks
)
select user_id, coalesce(columns(* exclude (user_id))::varchar, '') from cells
