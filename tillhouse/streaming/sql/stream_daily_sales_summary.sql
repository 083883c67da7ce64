FROM ${gold_daily_sales_summary}
