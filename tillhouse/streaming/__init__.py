"""Structured Streaming jobs that apply the shop's write rules to keep stored tables up to date.

Feed records can arrive arbitrarily late or be redelivered at any time, so no job sets a watermark or drops late data.
"""
