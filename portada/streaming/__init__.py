"""Structured Streaming jobs: ``headlines_stream`` (raw pages replace their partitions as they
arrive, with live counts) and ``fetch_stream`` (deduplicated download-log counts).
"""
