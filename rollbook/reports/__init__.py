"""Standard reports on the gold tables, an overview of all tables, and ad hoc SQL."""
