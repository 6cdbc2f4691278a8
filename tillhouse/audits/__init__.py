"""Data-quality audits of the stored tables and the feeds."""
