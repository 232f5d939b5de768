"""Structured Streaming jobs that incrementally update stored tables and reports.

Headlines can arrive years late and must still be counted, so no job uses a watermark. The final
tables are independent of row order and micro-batch boundaries.
"""
