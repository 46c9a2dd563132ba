with recursive parents as (
    select c.device_id, c.list_pos, c.quadrant, (
        select p.list_pos from legacy_tasks p
        where p.device_id = c.device_id and p.text = c.text and p.plan_date < c.plan_date
            and p.done is not true
        order by p.plan_date desc, p.list_pos desc
        limit 1
    ) as parent_pos
    from legacy_tasks c
),
walk as (
    select *, list_pos as root_pos, quadrant as root_quadrant, 0 as depth
    from parents
    where parent_pos is null
    union all
    select c.*, root_pos, root_quadrant, depth + 1
    from parents c
    join walk p on p.device_id = c.device_id and p.list_pos = c.parent_pos
)
select
    device_id, list_pos, parent_pos, root_pos, depth,
    count(*) over (partition by device_id, root_pos) as family_size,
    (root_quadrant in ('do', 'delegate') and quadrant in ('schedule', 'eliminate')) is true
        as lost_urgency
from walk
