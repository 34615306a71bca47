"""Structured Streaming jobs that incrementally update Parquet tables.

Files can arrive many days late and must still be processed, so no job sets a watermark. Spark's
state store is used only where the state is bounded without one: by station, or by half-hour
window. State that grows daily is stored in tables instead, and each micro-batch reads only the
days it affects.
"""
