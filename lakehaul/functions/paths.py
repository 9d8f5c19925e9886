"""Column expressions for file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_key(path: Column | str) -> Column:
    """Normalize a path for comparison by stripping its URI scheme and leading slashes.

    Logs and listings may refer to the same file with `s3://` or `s3a://`, `file:/` or `file:///`.
    Comparing raw paths would make every live file look like an orphan.
    """
    return F.ltrim(F.substr(path, F.instr(path, ":") + 1), F.lit("/"))


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)
