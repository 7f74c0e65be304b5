"""Input readers and output stores for any file system that Spark supports."""
