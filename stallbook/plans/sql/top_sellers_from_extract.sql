${top_sellers_by_month}
