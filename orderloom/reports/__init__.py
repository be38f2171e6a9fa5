"""Reports on sales, orders, shipping, customers and stock."""
