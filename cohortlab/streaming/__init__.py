"""Structured Streaming jobs over the order feed."""

from cohortlab.streaming.orders import (
    arm_scorecard_stream,
    daily_revenue_by_arm_stream,
    ingest_orders,
    order_stream,
    read_late_rows,
    read_order_stream_table,
    read_snapshot,
)

__all__ = ["arm_scorecard_stream", "daily_revenue_by_arm_stream", "ingest_orders", "order_stream", "read_late_rows", "read_order_stream_table", "read_snapshot"]
