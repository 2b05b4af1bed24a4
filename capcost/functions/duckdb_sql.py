"""Time expressions for the DuckDB check statements, on epoch microseconds so
that hours, minutes and days are UTC ones whatever DuckDB's time zone is."""


def floor_seconds(col: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})"


def hour(col: str) -> str:
    return floor_seconds(col, 3600)


def minute(col: str) -> str:
    return floor_seconds(col, 60)


def utc_day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(epoch_us({col}) // 86400000000 AS INTEGER))"


def utc_hour_of_day(col: str) -> str:
    return f"CAST((epoch_us({col}) // 3600000000) % 24 AS INTEGER)"


def utc_weekday(col: str) -> str:
    return f"CAST(((epoch_us({col}) // 86400000000) + 3) % 7 + 1 AS INTEGER)"


def seconds(col: str) -> str:
    return f"(epoch_us({col}) / 1000000.0)"
