"""Building blocks of the streaming jobs: lifecycle, windows, detectors and monitoring."""
