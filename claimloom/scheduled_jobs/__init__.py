"""Reports on the database servers' scheduled jobs: definitions, schedules and run history."""
