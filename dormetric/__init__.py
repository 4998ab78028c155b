"""dormetric: student-housing analytics on Spark.

Reports on arrears, revenue, ranking points and room availability; table-scale
data-quality checks, validated loads, cascading deletes and key changes; and
batch and streaming workflows for invoicing, payments, room allocation and
room exchange. Every job is a function from DataFrames to DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
