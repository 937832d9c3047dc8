"""Structured Streaming jobs. Each keeps a published table up to date and resumes from its checkpoint on restart."""
