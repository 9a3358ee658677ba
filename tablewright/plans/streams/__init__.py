"""Jobs that read tables as streams. Each resumes when run again with the same ``out_dir``."""
