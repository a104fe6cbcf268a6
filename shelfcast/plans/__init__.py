"""Warehouse jobs: ingestion, the star schema, the wide table and the weekly pipeline."""
