SELECT request_id, item_id, outcome, stock_after FROM (${purchase_decisions})
