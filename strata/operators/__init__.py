"""Reusable DataFrame operators: merges, change history, incremental refresh, governance and budgets."""
