"""Source reconciliation, audits and reports for the film table."""
