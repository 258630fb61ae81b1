"""decklake: a Spark-native warehouse for trading-card tournament results.

The package turns collected tournament documents, a scraped card catalog and
stored web pages into typed warehouse tables and deck-versus-deck statistics.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole pipeline; Python runs on executors only where HTML must be parsed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
