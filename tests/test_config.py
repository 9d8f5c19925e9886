from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from lakehaul import IcebergLake, Lake
from lakehaul.config import Config
from lakehaul.errors import InvalidConfig

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "lake.toml"


def test_example_config_defines_three_load_specs(monkeypatch):
    # Dummy password used only for this test.
    monkeypatch.setenv("CRM_PASSWORD", "made-up")
    lines, invoices, contacts = Config.read(EXAMPLE_CONFIG_PATH).specs()
    assert (lines.target, lines.database.without_locks) == (
        "erp_billing_invoicelines",
        True,
    )
    assert (invoices.chunked, invoices.maintain) == (False, True)
    assert contacts.database.options == {
        "fetchsize": 20_000,
        "user": "lake_reader",
        "password": "made-up",
    }


def test_specs_require_passwords_only_for_selected_databases(monkeypatch):
    monkeypatch.delenv("CRM_PASSWORD", raising=False)
    assert len(Config.read(EXAMPLE_CONFIG_PATH).specs(["ERP_Billing_Invoices"])) == 1
    with pytest.raises(InvalidConfig, match="CRM_PASSWORD"):
        Config.read(EXAMPLE_CONFIG_PATH).specs()


def test_lake_section_selects_backend(spark, tmp_path):
    lake = Config(
        {"root": str(tmp_path)}, write={"max_writers": 0}, retention={"orphan_days": 7}
    ).open_lake(spark)
    assert isinstance(lake, Lake)
    assert (lake.settings.max_writers, lake.retention.orphan_age) == (
        None,
        timedelta(days=7),
    )
    assert isinstance(
        Config({"root": str(tmp_path), "catalog": "glue"}).open_lake(spark), IcebergLake
    )


@pytest.mark.parametrize(
    ("database", "table", "complaint"),
    [
        ({"url": "jdbc:x"}, {"table": "Erp.dbo.T", "splitkey": "id"}, "splitkey"),
        ({"url": "jdbc:x"}, {"table": "T", "split_key": "id"}, "database.schema.table"),
        ({"url": "jdbc:x"}, {"table": "Crm.dbo.T", "split_key": "id"}, "databases.Crm"),
        # Dummy password used only for this test.
        (
            {"url": "jdbc:x", "password": "made-up"},
            {"table": "Erp.dbo.T", "split_key": "id"},
            "password_env",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(database, table, complaint):
    with pytest.raises(InvalidConfig, match=complaint):
        Config({}, databases={"Erp": database}, tables=[table]).specs()
