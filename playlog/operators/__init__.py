"""Reusable DataFrame operators: ids, loads, joins, extraction and audits."""
