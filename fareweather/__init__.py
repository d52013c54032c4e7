"""A Spark star schema for taxi trips and street-level air temperature."""

from fareweather.period import Period

__all__ = ["Period"]
