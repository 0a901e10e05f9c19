"""Audits of table contracts and their declared lineage."""
