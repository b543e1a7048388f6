"""Purchase orders, supplier deliveries and stock on order."""
