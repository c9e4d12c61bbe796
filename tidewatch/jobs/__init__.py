"""End-to-end jobs that read input and write or print results."""
