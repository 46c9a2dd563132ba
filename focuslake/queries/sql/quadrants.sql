select * from (values
    ('do', 1, 'Do first', true, true),
    ('schedule', 2, 'Schedule', false, true),
    ('delegate', 3, 'Delegate', true, false),
    ('eliminate', 4, 'Eliminate', false, false)
) as q(quadrant, sort_order, label, urgent, important)
