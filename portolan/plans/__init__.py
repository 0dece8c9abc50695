"""Table-building jobs and analyses of the arrivals data lake."""
