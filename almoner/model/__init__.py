"""Data model: table definitions, constraints, and the request types that staff submit."""
