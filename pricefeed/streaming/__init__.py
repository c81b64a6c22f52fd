"""Structured Streaming jobs that update tables incrementally and can be stopped and restarted at any point.

None of them sets a watermark. Rows can arrive months late or carry future timestamps, so a
watermark would drop valid rows and let one bad timestamp finalize days early.
"""
