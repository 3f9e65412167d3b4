"""Load, validate, version, analyse and forecast market price bars on Apache Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
