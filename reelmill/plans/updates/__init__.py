"""Idempotent incremental table updates that tolerate out-of-order and duplicate deliveries."""
