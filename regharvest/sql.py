"""Reference SQL kept beside the jobs it describes, for checking them with DuckDB.

Each ``.sql`` file states, over the input tables registered as views under
their own names, what one job returns. Reports over the merged store read a
``merged_store`` relation, which :func:`reference_sql` defines from
``operators/merged_store.sql``.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Reference SQL file of each job, relative to the package.
REFERENCE_FILES = {
    "read_packed_ids": "sources/packed_id_items.sql",
    "read_ledger": "sources/ledger_cells.sql",
    "validate_packed_ids": "sources/invalid_packed_ids.sql",
    "duplicate_deliveries": "sources/deliveries_per_tab.sql",
    "pending_work": "operators/pending_work_items.sql",
    "ordinal_range": "operators/position_range.sql",
    "pending_ordinals": "operators/pending_positions.sql",
    "compact_ledger": "operators/compacted_ledger.sql",
    "filter_hosts": "operators/allowed_host_captures.sql",
    "upsert_company_records": "operators/merged_store.sql",
    "store_field_coverage": "plans/field_coverage.sql",
    "overseas_parent_countries": "plans/parent_countries.sql",
    "director_company_index": "plans/shared_directors.sql",
    "host_mix": "plans/host_counts.sql",
}
# Jobs whose reference SQL reads the merged store.
OVER_MERGED_STORE = {"store_field_coverage", "overseas_parent_countries", "director_company_index"}


def _read(rel: str) -> str:
    with open(os.path.join(_HERE, rel), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Self-contained reference SQL of one job over the input tables."""
    body = _read(REFERENCE_FILES[name])
    if name not in OVER_MERGED_STORE:
        return body
    merged = f"merged_store AS (\n{_strip_comments(_read(REFERENCE_FILES['upsert_company_records']))}\n)"
    query = _strip_comments(body)
    if query[:4].upper() == "WITH":
        return f"WITH {merged},\n{query[4:].lstrip()}"
    return f"WITH {merged}\n{query}"
