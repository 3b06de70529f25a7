SELECT DISTINCT * FROM sales_history WHERE period IN (SELECT period FROM calendar)
