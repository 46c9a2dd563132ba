select unnest([
    'task_created', 'task_edited', 'task_moved', 'task_completed', 'task_reopened',
    'task_deleted', 'task_carried_over', 'pomodoro_started', 'pomodoro_paused',
    'pomodoro_resumed', 'pomodoro_finished', 'pomodoro_abandoned'
]) as event_type
