"""DataFrame operators. Every group, window and join is keyed by ``statement_id``."""
