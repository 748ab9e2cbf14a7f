"""Distributed operators that Spark lacks. All are exact and tolerate severe key skew."""
