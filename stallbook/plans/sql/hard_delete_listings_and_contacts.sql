SELECT * FROM (${removal_outcomes}) WHERE table_name IN ('item', 'address', 'phone')
