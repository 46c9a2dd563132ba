select
    bin_no,
    bin_name,
    count(task_id) as tasks,
    tasks / (select nullif(count(*), 0) from urgent_tasks where downgraded) as share
from (values (1, 'Within a day'), (2, 'Day 2'), (3, 'Day 3'), (4, 'Later')) as b(bin_no, bin_name)
left join urgent_tasks on downgraded and bin_no = least(floor(hours_to_downgrade / 24), 3) + 1
group by bin_no, bin_name
