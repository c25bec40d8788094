"""Structured Streaming jobs that keep tables up to date as files and feed messages arrive.

No job uses a watermark, because corrections can arrive weeks late and must still be applied. Each job can be
stopped at any point and resumed from its output directory without data loss or duplicates.
"""
