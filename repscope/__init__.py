"""repscope: product-reputation analytics on Spark.

The library turns saved shop pages, saved video-search and comment-page
responses and a comment message log into scored, per-product comment tables
and the reports built on them (totals, per-country verdicts, terms, trends).

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
