"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<name>.sql`` file here reads the brokerage tables as views named after
the tables, with the default report date 2024-12-31.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final result equals a batch job's: they share its statement.
SAME_RESULT = {
    "stream_feed_intake": "feed_rows",
    "stream_deal_state": "deal_state_from_changes",
    "stream_commission_accrual": "accrue_commissions",
    "stream_lead_conversion": "convert_leads",
}


# Jobs whose result is the union of other jobs' results.
UNION_OF = {
    "integrity_audit": ("required_column_violations", "capacity_violations", "domain_violations",
                        "unique_key_violations", "reference_violations", "check_rule_violations"),
}


def available() -> list[str]:
    """Names of the jobs that have a SQL statement here."""
    files = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(files + list(SAME_RESULT) + list(UNION_OF))


def statement(name: str) -> str:
    """SQL text for job ``name``."""
    if name in UNION_OF:
        return "\nUNION ALL\n".join(f"SELECT * FROM (\n{statement(part)}\n)" for part in UNION_OF[name])
    name = SAME_RESULT.get(name, name)
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
