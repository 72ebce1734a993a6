"""Structured Streaming jobs that keep account-grain results current as facts
arrive: activity maxima, churn labels and a running score monitor."""
