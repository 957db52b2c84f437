SELECT *, net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY state), 0) AS state_share
FROM (
    SELECT
        if(state = '', 'NÃO INFORMADO', state) AS state,
        if(segment = '', 'NÃO INFORMADO', segment) AS segment,
        if(company_size = '', 'NÃO INFORMADO', company_size) AS company_size,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue
    FROM gold_fct_sales_master
    LEFT JOIN refined_dim_clients USING (customer_id)
    GROUP BY 1, 2, 3
)
