"""Models trained on sales data: risk scoring, forecasting, attribute imputation and customer segmentation."""
