"""Column expressions for parsing the upload CSV dialect.

Fields are comma-delimited and optionally double-quoted, with ``""`` as an escaped quote. Backslash
is not an escape character and multiline fields are not supported. Spark's CSV reader applies one
schema by position to all files in a scan; these expressions let each line be parsed against its
own file's header instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from tillbook.functions import checks

NULL_MARKER = "NA"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a comma and the next field. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes and dropping any trailing carriage return."""
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), text), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(text, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner quotes, preserving whitespace."""
    inner_text = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def trimmed_text(field: Column) -> Column:
    """Unquote a field and trim leading and trailing spaces and tabs."""
    return btrim(unquote(field), lit(" \t"))


def null_if_missing(text: Column) -> Column:
    """Convert already trimmed text to null if it is empty or ``NA``."""
    return when(~text.isin("", NULL_MARKER), text)


def null_if_marked(text: Column) -> Column:
    """Convert text to null only if it is exactly ``NA``."""
    return when(text != NULL_MARKER, text)


# The two parsing modes, each a sequence of transformations from raw field to value.
TRIMMED = (trimmed_text, null_if_missing)
VERBATIM = (unquote, null_if_marked)


def header_names(header: Column) -> Column:
    """Return a header line's column names in order, including empty and duplicate names."""
    without_bom = when(header.startswith(BYTE_ORDER_MARK), substr(header, lit(2)))
    return transform(split_fields(without_bom.otherwise(header)), trimmed_text)


def is_blank_line(line: Column) -> Column:
    """Check that a line has only commas and whitespace, like a spreadsheet's trailing rows."""
    return checks.matches(line, r"[, \t]*+\r?")
