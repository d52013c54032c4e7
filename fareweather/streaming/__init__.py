"""Structured Streaming jobs that update tables incrementally as new data arrives.

No job sets a watermark, because rows can arrive days late and timestamps can be off by years. A
watermark would drop the late rows, and a single far-future timestamp would close every open hourly
window. State size is limited by other means.
"""
