-- The devices with the zone that applies to each, and its today.
select
    devices.*,
    ifnull(z.zone, 'UTC') as zone,
    timezone(ifnull(z.zone, 'UTC'), captured_at)::date as today
from devices
left join known_zones z on z.zone = devices.timezone
