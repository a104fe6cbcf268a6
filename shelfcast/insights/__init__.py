"""Sales analytics: series profiles, totals, growth, and calendar and price effects."""
