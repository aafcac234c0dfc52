"""Reports on claim adjudication turnaround time and pending claim inventory."""
