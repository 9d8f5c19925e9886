"""Read-only, lake-wide audit reports built from five metadata tables:

- `load_runs` and `source_columns`, from `Lake.journal`;
- `table_versions` and `version_files`, from `lakehaul.lake.inventory.Inventory`;
- `lake_files`, from `lakehaul.lake.inventory.list_lake_files` or an object store inventory.

A table's current version is the one with the highest `version_id`.
"""
