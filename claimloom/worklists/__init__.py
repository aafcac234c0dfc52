"""Claim worklists and the commands they send to the adjudication service through an outbox."""
