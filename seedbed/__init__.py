"""seedbed: Spark jobs for plant-nursery back-office data.

Stock, defect, movement, order and revenue reports; replay of the greenhouse
stage journal into stage and bucket balances; greenhouse sensor roll-ups; and
the upkeep jobs (back-fills, merges, label tracing, notification routing)
that keep the tables usable. Every job is a function from DataFrames to a
DataFrame, so Catalyst plans the whole pipeline.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
