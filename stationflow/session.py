"""A SparkSession configured for the station jobs.

Settings that matter at scale:

* adaptive execution re-plans joins at run time, so a join against a small
  registry becomes a broadcast only after its real size is known, and skewed
  shuffle partitions (the busy station) are split;
* the session time zone is UTC, so zone-less reading times and UTC audit
  times never shift;
* Arrow batches carry data to and from the few pandas steps.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "stationflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
