"""Song and artist charts, audience metrics and session reports."""
