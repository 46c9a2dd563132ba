select
    user_id,
    week_start,
    ifnull(max(focus_share) filter (quadrant = 'do'), 0) as do_share,
    ifnull(max(focus_share) filter (quadrant = 'schedule'), 0) as schedule_share,
    ifnull(max(focus_share) filter (quadrant = 'delegate'), 0) as delegate_share,
    ifnull(max(focus_share) filter (quadrant = 'eliminate'), 0) as eliminate_share
from weekly_focus_share
group by all
