select measure, upper(measure[1]) || measure[2:] as label, value
from (values
    ('rows received', (select count(*) from raw_events)),
    ('events after dedupe', (select count(*) from stage_events)),
    ('duplicate rows removed',
        (select count(*) - count(distinct event_id) from accepted_deliveries)),
    ('rows quarantined', (select count(*) from quarantine_events)),
    ('timestamps repaired', (select count(*) from stage_events where timestamp_repaired)),
    ('late events (arrived after the day they happened)',
        (select count(*) from stage_events where local_date < arrived_on)),
    ('sessions missing a start or end (lost events)',
        (select count(*) from focus_sessions where not is_complete)),
    ('tasks missing their created event (lost events)',
        (select count(*) from dim_tasks where created_at is null))
) as measures(measure, value)
