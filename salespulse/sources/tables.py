"""Reading the weekly export tables.

Each table is a Parquet dataset named after the table under a base folder.
Only the columns a job selects are read: Catalyst prunes the scan, and
filters on plain columns are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRM_LEADS = "crm_leads"
FIELD_VISITS = "field_visits"
CLOSED_DEALS = "closed_deals"
STORE_RESULTS = "store_results"
REP_KPIS = "rep_kpis"
EXPORT_LINES = "export_lines"
LEAD_STAGE_CHANGES = "lead_stage_changes"
ALERT_THRESHOLDS = "alert_thresholds"

REPORT_INPUTS = (CRM_LEADS, FIELD_VISITS, CLOSED_DEALS, STORE_RESULTS, REP_KPIS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))
