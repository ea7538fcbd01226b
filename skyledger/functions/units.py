"""Temperature conversions. Results are not rounded."""

from pyspark.sql import Column

FREEZING_KELVIN = 273.15


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to degrees Celsius."""
    return kelvin - FREEZING_KELVIN


def kelvin_to_fahrenheit(kelvin: Column) -> Column:
    """Convert Kelvin to degrees Fahrenheit. Multiplying by 1.8 instead would change the last digit of some values."""
    return kelvin_to_celsius(kelvin) * 9 / 5 + 32
