SELECT * FROM refined_dim_sellers
