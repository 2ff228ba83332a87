"""Bus-fleet telemetry on Spark: from raw GPS feed responses to stores, reports and models."""

from kerbside.session import get_session

__all__ = ["get_session"]
__version__ = "0.1.0"
