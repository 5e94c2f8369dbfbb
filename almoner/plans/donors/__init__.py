"""Reports on donors and their giving."""
