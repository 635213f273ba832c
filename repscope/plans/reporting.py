"""Reporting run: stored scored comments -> the dashboard's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repscope.operators import reports as R
from repscope.operators import terms as T


def write_dashboard_tables(scored: DataFrame, out_root: str, top_k: int = 200) -> dict[str, str]:
    """Write the product summary, country verdicts, per-country report and top terms.

    ``scored`` is read once per table; each table is a small aggregate, so
    the run costs a few scans of the store, never a collect.
    """
    tables = {
        "product_summary": R.reputation_summary(scored),
        "country_verdicts": R.country_verdict(scored),
        "country_report": R.reputation_report(scored),
        "top_terms": T.top_terms(T.term_frequencies(scored), k=top_k),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_root}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths
