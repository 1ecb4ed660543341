"""Landed input tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "audit_lines", "hbase_lines", "auth_lines", "gc_lines", "collector_docs",
    "metric_packs", "job_confs", "alert_history", "resource_listing",
    "ip_zones", "sensitivity_rules", "policies",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
