"""Reports on volunteers and their schedules."""
