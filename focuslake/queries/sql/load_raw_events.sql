with loaded_days as (
    select arrived_on from inbox_files except select arrived_on from inbox_lines where bad
)
select arrived_on, line_no, user_id, body from raw_events anti join loaded_days using (arrived_on)
union all
select arrived_on, line_no, user_id, body from inbox_lines semi join loaded_days using (arrived_on)
where body != ''
