"""General-purpose operators that Spark lacks, and skew-resistant versions of those that send a hot key to one task."""
