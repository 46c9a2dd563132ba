with sums as (
    select
        d.device_id, q.quadrant, urgent, important, label,
        ifnull(sum(secs) filter (e.quadrant = q.quadrant), 0)::bigint as focused_secs,
        floor(focused_secs / 60 + 0.5)::bigint as mins,
        sum(secs) as total
    from (select distinct device_id from device_events) d
    cross join quadrants q
    left join device_session_ends e on e.device_id = d.device_id
    group by d.device_id, q.quadrant, urgent, important, label
)
select
    device_id, quadrant, urgent, important, label,
    case quadrant
        when 'do' then 'Urgent · Important' when 'schedule' then 'Important'
        when 'delegate' then 'Urgent' else 'Neither'
    end as subtitle,
    focused_secs,
    mins as focus_mins,
    case
        when mins < 60 then mins || 'm'
        when mins % 60 = 0 then mins // 60 || 'h'
        else mins // 60 || 'h ' || mins % 60 || 'm'
    end as focus_label,
    ifnull(focused_secs / nullif(total, 0), 0) as focus_share
from sums
