SELECT *, if(lead_time_days > 3, 1, 0) AS is_delayed FROM chosen_deliveries
