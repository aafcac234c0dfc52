"""Structured Streaming jobs that replace lookback filters, flag resets and polling.

Late data must be processed no matter how late it arrives, so none of these jobs uses a watermark.
"""
