SELECT * FROM latest_headers
