"""Data readers and writers. Existing files are never deleted or overwritten."""
