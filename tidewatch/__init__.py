"""Event-time analytics for an online shop's clickstream, access log, logins and orders."""

__version__ = "0.2.0"
