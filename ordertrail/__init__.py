"""Load, validate and analyse the clickstream and order exports of an online-ordering platform with Spark."""

__version__ = "0.1.0"
