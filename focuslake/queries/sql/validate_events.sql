select arrived_on, line_no, user_id, event_id, event_type, invalid_reason from typed_deliveries
