"""Data sources and sinks: the data lake, the message queue, the shop's database and extracts."""
