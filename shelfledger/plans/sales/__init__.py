"""Sales: order lines, the sales fact, and reports on prices, baskets and demand."""
