"""Structured Streaming jobs over the invoice-line topic and scoring requests.

Every operator here is a plain DataFrame transformation that works the same on
a batch read and on a stream; the jobs add a watermark, a checkpointed sink
and an ``availableNow`` (drain, then stop) or continuous trigger.
"""
