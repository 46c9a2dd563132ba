select
    arrived_on, line_no, user_id, event_id, event_type, invalid_reason, body as raw_body,
    exists (select 1 from accepted_deliveries a where a.event_id = d.event_id) as recovered
from typed_deliveries d
where invalid_reason is not null
