SELECT DISTINCT * FROM gold_fct_customer_experience
