"""Daily, monthly and yearly time series of word usage.

These jobs operate on per-period counts rather than tokens. Each word has at most one row per
period, so per-word window partitions and tables of period totals are both bounded by the number
of periods.
"""
