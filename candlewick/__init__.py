"""candlewick: market price ticks on Spark.

One set of DataFrame operators serves batch tables and Structured Streaming:
topic messages are decoded and cleaned into typed ticks, archived as Parquet,
rolled into event-time open/high/low/close candles and loaded into keyed
serving tables; quote-poller responses are decoded, routed and published as
keyed JSON messages; analysis queries answer the dashboards' questions.
"""

__version__ = "0.1.0"
