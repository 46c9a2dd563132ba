with counts as (
    select
        arrived_on,
        files,
        l.*,
        (select count(*) from raw_events r where r.arrived_on = d.arrived_on) as rows_before,
        (select count(*) from load_raw_events r where r.arrived_on = d.arrived_on) as rows_after,
        (
            select count(*) from raw_events r
            anti join load_raw_events using (arrived_on, user_id, body)
            where r.arrived_on = d.arrived_on
        ) as rows_lost,
        (
            select count(*) from load_raw_events r
            anti join raw_events using (arrived_on, user_id, body)
            where r.arrived_on = d.arrived_on
        ) as rows_gained
    from (select arrived_on, count(*) as files from inbox_files group by all) d,
    lateral (
        select
            count(*) as lines,
            count(*) filter (body = '') as blank_lines,
            count(*) filter (bad) as bad_lines,
            min(line_no) filter (bad) as first_bad_line
        from inbox_lines i
        where i.arrived_on = d.arrived_on
    ) l
)
select
    arrived_on,
    case when bad_lines > 0 then 'refused' when rows_before = 0 then 'added' else 'replaced' end
        as status,
    * exclude (arrived_on)
from counts
