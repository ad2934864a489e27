"""Warehouse jobs as DataFrame plans: star schema, facts, reports, audits, feed."""
