"""Inventory planning from forecast errors: demand segments, safety stock, reorder points and service levels."""
