"""Data quality rules, pre-publish quality gates, and audits of the feeds and layers."""
