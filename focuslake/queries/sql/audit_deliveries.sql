with log as (
    select
        *,
        row_number() over (partition by user_id, event_id order by arrived_on, line_no) as copy,
        lag(occurred_at) over (partition by user_id order by arrived_on, line_no) as previous
    from schema_facts
    where well_formed and has_offset
),
flags as (
    select arrived_on, line_no, unnest([
        if(copy > 1, 'duplicate_event_id', null),
        if(occurred_at < previous, 'out_of_order', null),
        if(day_text = timezone(zone, occurred_at)::date::varchar, null, 'local_date_mismatch')
    ]) as code, user_id, event_id
    from log
)
select * from flags where code is not null
