"""Streaming jobs that update tables incrementally as trips arrive.

Trips can arrive months late and must still be counted, so no watermark could ever evict entries
from Spark's state store. These streams keep their state in warehouse tables instead. Each batch
reads only the dates it affects and commits its output together with its batch ID.
"""
