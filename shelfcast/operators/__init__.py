"""DataFrame transformations for cleaning and modeling sales data."""
