"""The weekly report: input checks, sections, commit markers and the audit table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from salespulse.plans import inputs as report_inputs
from salespulse.plans.summary import report_summary
from tests.conftest import data_dir


def test_missing_columns_reported_together(spark):
    base = data_dir("sf0.001")
    ins = report_inputs.read_inputs(spark, base)
    broken = dict(ins.tables())
    broken["store_results"] = broken["store_results"].drop("year", "month")
    broken["crm_leads"] = broken["crm_leads"].drop("stage")
    with pytest.raises(report_inputs.MissingColumnsError) as err:
        report_inputs.check_inputs(broken)
    msg = str(err.value)
    assert "store_results.year" in msg and "store_results.month" in msg and "crm_leads.stage" in msg
