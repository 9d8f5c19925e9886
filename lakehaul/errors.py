"""Exceptions that abort a job. None of them leaves a table partially updated."""


class LakehaulError(Exception):
    """Base class for lakehaul exceptions."""


class InvalidConfig(LakehaulError):
    """The configuration cannot be read, or has a missing or invalid setting."""


class NameCollision(LakehaulError):
    """Two columns or two source tables map to the same name in the lake."""


class EmptySource(LakehaulError):
    """The source returned no rows, and continuing would empty the target table."""


class UnsuitableKey(LakehaulError):
    """A column is missing, or its type does not support the requested read partitioning."""


class InvalidChangeSet(LakehaulError):
    """A change set contains a duplicate key, a null key or an unknown operation."""


class SchemaMismatch(LakehaulError):
    """The input schema does not match that of the target table or staging area."""


class UnknownVersion(LakehaulError):
    """A table version never existed or has expired."""


class CommitConflict(LakehaulError):
    """A concurrent writer committed first, so the operation must be retried."""


class IncompleteStaging(LakehaulError):
    """A staging directory is incomplete, is missing files or belongs to a different load."""


class DamagedTable(LakehaulError):
    """A table's data files no longer contain the committed rows."""


class IncompletePurge(LakehaulError):
    """Erased rows were deleted from the table, but files containing them are still pending removal."""
