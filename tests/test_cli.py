from __future__ import annotations

import json
import shlex
from collections.abc import Callable

import pytest

from lakehaul.cli import main
from tests.support import to_multiset

CONFIG = """
[lake]
root = "{root}"
namespace = "{namespace}"

[retention]
version_minutes = 60

[databases.Erp]
url = "{url}"

[[tables]]
table = "Erp.dbo.Sales"
split_key = "ID"
connections = 2
"""
SALES = '"dbo"."Sales"'


@pytest.fixture
def config(spark, tmp_path, lake, source) -> str:
    """Create and configure a source table of ten sales, where sale N is sold and modified N days after 1 March."""
    sale_date_expr = "date_add(DATE '2024-03-01', INT(id))"
    columns = (
        "id AS ID",
        "1 AS AMOUNT",
        f"{sale_date_expr} AS SOLD_ON",
        f"CAST({sale_date_expr} AS TIMESTAMP_NTZ) AS EDITED",
    )
    source.create_table(
        "Erp.dbo.Sales", spark.range(0, 10, numPartitions=1).selectExpr(*columns)
    )
    path = tmp_path / "lake.toml"
    path.write_text(
        CONFIG.format(
            root=lake.storage.root, namespace=lake.namespace, url=source.database.url
        )
    )
    return str(path)


@pytest.fixture
def run(config, capsys) -> Callable[[str], list[dict]]:
    def run_command(command: str) -> list[dict]:
        assert (
            main(
                ["--config", config, "--run-date", "2024-03-10", *shlex.split(command)]
            )
            == 0
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_rollback_and_maintain_after_accidental_filtered_load(run):
    assert run("load-all")[0]["rows_read"] == 10
    assert (
        run(
            """load Erp.dbo.Sales --split-key id --one-pass --condition "sold_on = '{ontem}'" """
        )[0]["version"]
        == 2
    )
    run("rollback erp_dbo_sales 1")
    assert (
        run("maintain erp_dbo_sales")[0]["maintenance"]["compaction"]["after"][
            "n_files"
        ]
        == 1
    )
    history = [
        (version["operation"], version["n_rows"])
        for version in run("history erp_dbo_sales")
    ]
    assert history == [
        ("replace", 10),
        ("replace", 1),
        ("rollback", 10),
        ("compact", 10),
    ]


def test_staged_extract_can_be_published_by_later_run(lake, run):
    [staged_load] = run("load Erp.dbo.Sales --split-key id --no-publish")
    assert lake.tables() == []
    assert run(f"publish erp_dbo_sales {staged_load['staging']}") == [
        {"target": "erp_dbo_sales", "version": 1, "n_rows": 10}
    ]
    assert run(f"resume erp_dbo_sales {staged_load['staging']}")[0]["rows_read"] == 10


def test_incremental_loads_sync_changes_using_source_column_names(lake, source, run):
    run("load-all erp_dbo_sales")
    source.execute(
        f"UPDATE {SALES} SET amount = 2", f"DELETE FROM {SALES} WHERE id = 0"
    )

    def read_amounts() -> list[int]:
        return [
            sale.amount for sale in sorted(lake.table("erp_dbo_sales").read().collect())
        ]

    run("upsert erp_dbo_sales --keys ID --modified-at EDITED")
    assert read_amounts() == [1] * 9 + [2]
    run("reload erp_dbo_sales --dated-by SOLD_ON --start {hoje-3d} --end {ontem}")
    assert read_amounts() == [1] * 6 + [2, 2, 1, 2]
    daily_results = run(
        "backfill erp_dbo_sales --dated-by SOLD_ON --amount AMOUNT --first-run 2024-03-09"
    )
    assert {day["run_date"]: day["total_after"] for day in daily_results} == {
        "2024-03-09": "13.0000",
        "2024-03-10": "14.0000",
    }
    run("sync-deletes erp_dbo_sales --keys ID")
    assert read_amounts() == [1] * 5 + [2] * 4
    assert (
        run("repair erp_dbo_sales --key ID --amount AMOUNT --modified-at EDITED")[0][
            "chunks_reloaded"
        ]
        == 1
    )
    assert read_amounts() == [2] * 9
    assert to_multiset(lake.journal.load_runs().select("outcome", "publish")) == {
        ("ok", True): 6
    }


def test_report_commands_write_full_results_to_parquet(spark, tmp_path, source, run):
    def collect_report(command: str, *columns: str):
        output_dir = str(tmp_path / command.split()[0])
        run(f"{command} --output {output_dir}")
        return to_multiset(spark.read.parquet(output_dir).select(*columns))

    run("load-all")
    source.execute(f"UPDATE {SALES} SET amount = 2 WHERE id = 3")
    assert collect_report(
        "report freshness", "target_name", "is_overdue"
    ) == to_multiset([("erp_dbo_sales", False)])
    assert collect_report(
        "reconcile erp_dbo_sales --keys ID", "id", "differing_columns"
    ) == to_multiset([(3, "amount")])
    uniqueness = collect_report(
        "profile erp_dbo_sales id amount", "key_column", "is_unique"
    )
    assert uniqueness == to_multiset([("id", True), ("amount", False)])


def test_follow_appends_or_merges_landed_files(tmp_path, lake, run):
    run("load-all")
    sales_df = lake.table("erp_dbo_sales").read()
    sales_df.withColumn("id", sales_df.id + 10).write.parquet(f"{tmp_path}/more")
    sales_df.where("id < 3").selectExpr(
        "*", "id AS change_id", "'D' AS op"
    ).write.parquet(f"{tmp_path}/feed")
    assert (
        run(f"follow erp_dbo_sales {tmp_path}/more --progress {tmp_path}/appended")[0][
            "n_rows"
        ]
        == 20
    )
    assert (
        run(
            f"follow erp_dbo_sales {tmp_path}/feed --progress {tmp_path}/merged --keys ID"
        )[0]["n_rows"]
        == 17
    )


def test_incomplete_erase_fails_and_lists_files_pending_removal(
    spark, tmp_path, config, capsys, run
):
    run("load-all")
    spark.range(3).write.parquet(f"{tmp_path}/requests")
    assert (
        main(
            [
                "--config",
                config,
                "erase",
                "erp_dbo_sales",
                f"{tmp_path}/requests",
                "--keys",
                "ID",
            ]
        )
        == 1
    )
    captured = capsys.readouterr()
    result = json.loads(captured.out)
    assert (result["rows_erased"], result["purge"]["is_complete"]) == (3, False)
    assert "erased rows stay on disk" in captured.err
    assert not spark.read.parquet(
        result["purge"]["expiry"]["files"]["removal_list"]
    ).isEmpty()
    assert [version["n_rows"] for version in run("history erp_dbo_sales")] == [7]


@pytest.mark.parametrize(
    ("command", "reason"),
    [
        ("load Erp.dbo.Sales --split-key id --condition id<0", "has no rows"),
        ("load-all erp_dbo_other", "no listed table"),
        ("rollback erp_dbo_sales 1", "has no versions"),
        ("resume erp_dbo_sales ''", "no staging folder"),
    ],
)
def test_failed_command_prints_reason_and_exits_nonzero(
    config, capsys, command, reason
):
    assert main(["--config", config, *shlex.split(command)]) == 1
    assert reason in capsys.readouterr().err
