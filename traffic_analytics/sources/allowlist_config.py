"""Allow-list configuration files.

A configuration is YAML with a ``production`` flag and two lists,
``domain`` (trusted origins) and ``github`` (trusted repository owners).  It
is small, bounded configuration: the file is read through Spark (so any
filesystem the cluster reads works), parsed once, and turned into a
``trusted_sources`` row for one deployment.  An unreadable or malformed
file is an error; a missing flag means not production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traffic_analytics import schema as S

try:
    import yaml
except ImportError:
    yaml = None


def parse_allowlist(text: str) -> dict:
    if yaml is None:
        raise RuntimeError("reading allow-list files needs PyYAML")
    config = yaml.safe_load(text) or {}
    if not isinstance(config, dict):
        raise ValueError("allow-list configuration must be a mapping")

    def strings(key):
        values = config.get(key)
        if values is None:
            return None
        if not isinstance(values, list):
            raise ValueError(f"allow-list '{key}' must be a list")
        return [str(v) for v in values if v is not None]

    return {
        "production": bool(config.get("production", False)),
        "domain": strings("domain"),
        "github": strings("github"),
    }


def read_allowlist_file(spark: SparkSession, path: str, deployment: str) -> DataFrame:
    """One ``trusted_sources`` row for ``deployment`` from a YAML file."""
    lines = spark.read.text(path, wholetext=True).collect()
    if not lines:
        raise FileNotFoundError(path)
    config = parse_allowlist(lines[0].value)
    row = (deployment, config["production"], config["domain"], config["github"])
    return spark.createDataFrame([row], S.TRUSTED_SOURCES)
