"""Table readers, declared schemas, column-role resolution and CSV I/O."""

from monthcast.sources.csvio import read_csv, write_csv
from monthcast.sources.roles import RoleNotFound, Roles, resolve_roles, role_report
from monthcast.sources.tables import (
    ORDER_LINES_SCHEMA,
    SCORING_REQUESTS_SCHEMA,
    STORE_LEDGER_SCHEMA,
    order_lines,
    read_table,
    scoring_requests,
    store_ledger,
)

__all__ = [
    "ORDER_LINES_SCHEMA",
    "SCORING_REQUESTS_SCHEMA",
    "STORE_LEDGER_SCHEMA",
    "RoleNotFound",
    "Roles",
    "order_lines",
    "read_csv",
    "read_table",
    "resolve_roles",
    "role_report",
    "scoring_requests",
    "store_ledger",
    "write_csv",
]
