"""Reference SQL for the reports, for checking them against an independent engine.

Each ``sql/<report>.sql`` file states in DuckDB SQL what the report of that
name returns, over the landed tables registered as views under their own
names.  Tests run both and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


# Streaming reports whose final table equals a batch report once all data is read.
STREAM_EQUIVALENTS = {
    "colour_coverage_stream": "mapping_coverage",
    "unmapped_colours_stream": "unmapped_colours_by_mapping",
    "profile_columns_stream": "profile_columns",
    "colour_summary_stream": "colour_summary",
    "feed_arrival_stream": "feed_arrivals",
    "feed_ingest_stream": "feed_ingest",
}


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every SQL file shipped beside the reports."""
    folder = resources.files("feedwright.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
