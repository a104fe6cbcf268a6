"""Retail demand analytics on Spark, from weekly sales ingestion to safety stock calculation."""

from shelfcast.dataset import RetailData
from shelfcast.session import build_session
from shelfcast.sources.warehouse import Warehouse

__all__ = ["RetailData", "Warehouse", "build_session"]
