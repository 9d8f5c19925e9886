"""Integration tests that run the reports against a real lake."""

from __future__ import annotations

from dataclasses import replace

import pytest
from lakehaul.reports import REPORTS, run_report


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_empty_for_new_lake(lake, name):
    assert run_report(lake, name).collect() == []
