"""Reports on campaigns, their events and their managers."""
