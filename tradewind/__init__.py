"""tradewind: market-trade analytics on Spark.

Trades arrive as JSON frames from a market-data socket, travel as bare Avro
datums over a message topic, and land in a detail table (one row per trade)
and a summary changelog (mean traded notional per symbol and trade time under
an event-time watermark). The package holds the batch and streaming jobs that
build, repair and analyse those tables.

Subpackages:
  functions  column expressions and Arrow-batched helpers (Avro, JSON checks, time)
  sources    readers and writers: landed frames, topic folders, tables
  operators  DataFrame -> DataFrame transforms
  plans      whole jobs that read a folder of tables and return a DataFrame
  streaming  Structured Streaming queries with checkpointed, idempotent sinks
"""

__version__ = "0.1.0"
