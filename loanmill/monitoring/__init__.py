"""Operational views of the landing folder, the loads and the audit log."""
