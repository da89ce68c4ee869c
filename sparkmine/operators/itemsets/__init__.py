"""Market basket analysis and frequent itemset mining."""
