"""DataFrame transformations that are independent of databases and lake tables."""
