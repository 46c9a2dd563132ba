select * exclude (body, invalid_reason) from typed_deliveries where invalid_reason is null
