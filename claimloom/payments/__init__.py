"""Claim payment totals, extracts, remittance files and overpayments."""
