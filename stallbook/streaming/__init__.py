"""Structured Streaming jobs that keep warehouse tables up to date as feed files arrive.

Late messages must never be dropped, so watermarks cannot be used to evict operator state. The jobs store
their state in warehouse tables instead, partitioned by day or by id. Each micro-batch reads only the affected
partitions, and AQE, which Spark disables for stateful operators, can still split skewed partitions.
"""
