"""A Spark warehouse for music listening data that loads JSON logs into a star schema for reporting."""

__version__ = "0.1.0"
