"""Landing data readers and atomic table writes, so a failed job never leaves a partial table."""
