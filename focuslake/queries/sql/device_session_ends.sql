select *, ifnull(payload.focused_secs, 0)::bigint as secs
from device_events
where event_type in ('pomodoro_finished', 'pomodoro_abandoned')
