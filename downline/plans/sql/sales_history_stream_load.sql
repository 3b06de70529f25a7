SELECT DISTINCT * FROM sales_history
