-- What both validations ask of each line's values, and the instant that it names.
with shaped as (
    select
        f.*,
        z.zone,
        regexp_full_match(event_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') as id_shaped,
        regexp_full_match(
            time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
        ) as time_shaped,
        regexp_full_match(day_text, '\d{4}-\d\d-\d\d') as day_shaped,
        regexp_matches(time_text[20:], '[Z+-]') as has_offset,
        event_type in (select event_type from event_types) as type_known,
        quadrant in (select quadrant from quadrants) as quadrant_known,
        from_quadrant in (select quadrant from quadrants) as from_known,
        source in ('app', 'backfill', 'demo', 'synthetic') as source_known,
        starts_with(event_type, 'pomodoro') as is_focus,
        event_type in ('pomodoro_finished', 'pomodoro_abandoned') as is_end,
        try_cast(time_text as timestamp) as clock
    from event_fields f
    left join known_zones z on z.zone = f.timezone
)
select
    *,
    -- With the offset of the day before: the earlier reading of a time that occurs twice.
    timezone(zone, clock - interval 1 day) + interval 24 hours as first_reading,
    case
        when time_text[12:13] > '23' then null
        when has_offset then try_cast(time_text as timestamptz)
        when timezone(zone, first_reading) = clock then first_reading
        else timezone(zone, clock)
    end as occurred_at
from shaped
