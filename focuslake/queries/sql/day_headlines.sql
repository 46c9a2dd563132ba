select device_id, summary_date, day_label, concat(
    if(tasks_total = 0, 'No tasks planned', format('{} of {} done', tasks_done, tasks_total)),
    '; ',
    if(focus_mins >= 60, format('{}h ', focus_mins // 60), ''),
    if(focus_mins % 60 > 0, format('{}m ', focus_mins % 60), ''),
    case
        when focus_mins <= 0 then 'no focus time'
        when top_quadrant is null then 'focused, no quadrant leading'
        else format('focused, {}% on {}', round(100 * top_share)::int, ifnull(label, top_quadrant))
    end
) as headline
from day_summary
left join quadrants on quadrant = top_quadrant
