"""tripflow: origin-destination trip analytics on Spark.

Provider CSV deliveries land in bronze tables, similar trips collapse into one
silver table, and gold tables hold weekly region statistics, a trip-level fact
and a region dimension. Every step is a DataFrame plan; batch jobs and
Structured Streaming share the same operators.
"""

__version__ = "0.1.0"
