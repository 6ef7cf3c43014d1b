"""Reports on the retail business: its customers, regions, payments and deliveries."""
