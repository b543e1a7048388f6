"""Daily stock levels, stock movements and current stock, derived from the stock update log."""
