select
    arrived_on, line_no, user_id, event_id,
    if(invalid_reason is null, 'accepted', 'quarantine') as destination, invalid_reason, body
from typed_deliveries
