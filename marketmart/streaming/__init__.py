"""Structured Streaming over the price feed: continuous upsert of the current prices and the
tables that follow from them (events, VWAP, monthly volume, the incremental fact)."""

from marketmart.streaming.price_feed import PriceFeedPipeline, read_feed_stream

__all__ = ["PriceFeedPipeline", "read_feed_stream"]
