"""DataFrame transformations that do not read or write stored tables."""
