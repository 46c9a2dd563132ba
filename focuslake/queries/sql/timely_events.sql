-- The events that the streams use: first deliveries among those at most three days late.
select distinct on (event_id) *
from accepted_deliveries
where arrived_on - local_date <= 3
order by arrived_on, line_no
