"""Reports on the vehicle business: its orders, users and car models."""
