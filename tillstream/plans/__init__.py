"""Batch jobs for reporting, exports, audits and analytics."""
