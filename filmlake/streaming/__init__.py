"""Streaming jobs that keep tables up to date as responses and user requests arrive.

Rows can arrive days late and more than once, and must not be dropped or double-counted. The jobs therefore use no
watermark, and produce the same result as their batch counterparts regardless of micro-batch boundaries.
"""
