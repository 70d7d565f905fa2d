"""Layout of a lake: the directory where the silver job stores its tables."""

from __future__ import annotations


class Lake(str):
    """A lake's root path. Pass it to a report instead of an archive path to read the stored silver tables."""


def silver_path(lake_dir: str, table: str) -> str:
    """Return the path of a silver table."""
    return f"{lake_dir}/silver/{table}"


def rejects_path(lake_dir: str, table: str) -> str:
    """Return the path where corrupt records from a table's snapshots are quarantined for inspection."""
    return f"{lake_dir}/rejects/{table}"


def backup_folder(lake_dir: str) -> str:
    """Return the backup directory for tables replaced by each run. Backups use the lake layout and are for rollback only."""
    return f"{lake_dir}/retired"


def suppression_list_path(root_dir: str) -> str:
    """Return the path of a lake's or archive's suppression list, which holds the hashed IDs of erased clients."""
    return f"{root_dir}/suppressed"
