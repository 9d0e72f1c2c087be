"""Sources and sinks: JSON Lines folders, feed documents, committed tables."""
