"""Reports on purchase lines: revenue, products, customers, baskets and approximate aggregates."""
