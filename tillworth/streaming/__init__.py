"""Structured Streaming jobs that incrementally update stored tables.

Sales can arrive years late and must still be counted, so these jobs do not use watermarks. Each job stores its
checkpoint alongside its tables and resumes from it when restarted with the same output directory.
"""
