SELECT *, (order_id IN (SELECT order_id FROM latest_headers)) IS TRUE AS has_header FROM refined_fact_sales
