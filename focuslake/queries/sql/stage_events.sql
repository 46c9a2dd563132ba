select distinct on (event_id) * from accepted_deliveries order by arrived_on, line_no
