"""End-of-day close: load, repair and reprocess, with control totals before and after the run."""
