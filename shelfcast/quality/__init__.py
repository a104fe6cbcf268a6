"""Data quality: blocking checks, reports that count issues, and audits that list them."""
