"""CSV line parsers, ranging from lenient to strict.

Spark's CSV reader silently repairs broken quoting, so it cannot detect malformed lines.
Each parser returns an array of fields, which is empty if the line does not match its format. All
patterns are possessive: they run in linear time and constant stack space for any line length.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = rf'"{QUOTED_CONTENT}"'
PLAIN_FIELD = r'[^",]*+'
RAW_FIELD = rf'{PLAIN_FIELD}(?:"[^"]*+"{PLAIN_FIELD})*+'
UP_TO_UNPAIRED_QUOTE = r'(?:[^"]*+")??'


def _build_fields_pattern(field: str, count: int, positions: Collection[int]) -> str:
    """Build a regex for `count` comma-terminated fields that captures those at `positions`."""
    return "".join(
        f"({field},)" if index in positions else f"{field}," for index in range(count)
    )


def _extract_fields(
    line: Column, pattern: str, group_count: int, value_pattern: str
) -> Column:
    """Match the line against `pattern` and keep the captured fields in one scan, then split them."""
    group_refs = "".join(f"${group + 1}" for group in range(group_count))
    fields = regexp_replace(
        concat(line, lit(",")), rf"(?s)\A(?:{pattern}\z|.+)", group_refs
    )
    return regexp_extract_all(fields, lit(rf"\G{value_pattern},"), 1)


def extract_raw_fields(line: Column, positions: Collection[int]) -> Column:
    """Extract the fields at `positions` (all above 0) in line order, preserving their quotes.

    Splits at each comma followed by an even number of double quotes. Quotes therefore pair from
    the end and only the first can be unpaired, which avoids a lookahead at every comma.
    """
    prefix_pattern = _build_fields_pattern(RAW_FIELD, max(positions) + 1, positions)
    pattern = f"{UP_TO_UNPAIRED_QUOTE}{prefix_pattern}(?:{RAW_FIELD},)*+"
    return _extract_fields(line, pattern, len(positions), f"({RAW_FIELD})")


def extract_quoted_fields(
    line: Column, positions: Collection[int], count: int
) -> Column:
    """Extract the values at `positions` from exactly `count` quoted fields, without unescaping."""
    pattern = _build_fields_pattern(QUOTED_FIELD, count, positions)
    return _extract_fields(line, pattern, len(positions), f'"({QUOTED_CONTENT})"')


def extract_well_formed_fields(line: Column, count: int) -> Column:
    """Extract the values of exactly `count` plain or quoted fields, without unescaping."""
    pattern = _build_fields_pattern(
        f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})", count, positions=()
    )
    return _extract_fields(
        line, f"({pattern})", 1, f'"?+((?<="){QUOTED_CONTENT}|{PLAIN_FIELD})"?+'
    )


def split_fields(line: Column) -> Column:
    """Split a line into any number of plain or quoted fields, without unquoting."""
    field_pattern = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
    return _extract_fields(line, f"((?:{field_pattern},)++)", 1, f"({field_pattern})")


def records(text: Column) -> Column:
    """Split file contents into non-empty CSV records, preserving line breaks inside quotes."""
    return regexp_extract_all(text, lit(r'\uFEFF?((?:[^"\r\n]++|"[^"]*+"?+)++)'), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field; plain fields are returned unchanged."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), unescape(content)).otherwise(field)


def unescape(content: Column) -> Column:
    """Unescape the doubled quotes inside a quoted field."""
    return replace(content, lit('""'), lit('"'))
