"""botica: pharmacy order analytics on Apache Spark.

Prices order lines with per-family VAT, keeps order totals current, grants
credit with installments, substitutes out-of-stock medicines, builds an audit
trail from change feeds, validates and imports customers, and answers sales
reports. Every job is a DataFrame transform made of built-in Spark
expressions; streaming versions run on Structured Streaming.
"""

__all__ = ["schemas", "session"]
