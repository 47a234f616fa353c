"""Structured Streaming jobs over request topics.

Each ``start_*`` function declares one streaming query and returns it running; the same
transformations serve Kafka in a deployment and offline topic folders in a replay.
"""
