"""Tables maintained incrementally with Structured Streaming.

No job sets a watermark, because rows can reach the archive over a year late and must still be counted.
Results are independent of micro-batch boundaries and restarts.
"""
