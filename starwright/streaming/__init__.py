"""Continuous loads with Structured Streaming: sale lines, stock readings and product history."""

from starwright.streaming.loads import (
    stream_inventory_load,
    stream_product_history,
    stream_sales_load,
)

__all__ = ["stream_inventory_load", "stream_product_history", "stream_sales_load"]
