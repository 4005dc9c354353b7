"""Column expressions for splitting text into lines, tokens and fields, and for repairing invalid UTF-8."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

REPLACEMENT_CHAR = "�"
_SINGLE_BYTE_ENCODING = "ISO-8859-1"
# Possessive quantifiers keep the match iterative, so that very long fields cannot overflow the stack.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def tokens(line: Column) -> Column:
    """Split a line on single spaces, keeping empty tokens."""
    return split(line, " ")


def lines_of(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    normalized = _replace(_replace(text, "\r\n", "\n"), "\r", "\n")
    lines = split(normalized, "\n")
    last_line_is_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.slice(lines, 1, size(lines) - last_line_is_empty.cast("int"))


def decode_latin1(raw: Column) -> Column:
    """Decode bytes as Latin-1 (one character per byte), so string functions can split them losslessly."""
    return decode(raw, _SINGLE_BYTE_ENCODING)


def split_binary_lines(raw: Column) -> Column:
    """Split binary data on LF, preserving each line's bytes. A trailing LF does not add an empty line."""
    lines = split(regexp_replace(decode_latin1(raw), r"\n\z", ""), "\n")
    return transform(lines, lambda line: encode(line, _SINGLE_BYTE_ENCODING))


def from_byte_text(text: Column) -> Column:
    """Re-decode text from `decode_latin1` as UTF-8, replacing invalid bytes via `repair_utf8`."""
    return repair_utf8(encode(text, _SINGLE_BYTE_ENCODING))


def repair_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each run of invalid bytes with a single U+FFFD.

    Any U+FFFD already in the input is temporarily escaped so that it is not collapsed into a run.
    """
    text = raw.cast("string")
    escaped = _replace(_replace(text, "&", "&a"), REPLACEMENT_CHAR, "&r")
    repaired = regexp_replace(
        make_valid_utf8(escaped), f"{REPLACEMENT_CHAR}+", REPLACEMENT_CHAR
    )
    return when(is_valid_utf8(text), text).otherwise(
        _replace(_replace(repaired, "&r", REPLACEMENT_CHAR), "&a", "&")
    )


def count_fields(raw: Column) -> Column:
    """Count the fields in a raw line as the number of tab bytes plus one."""
    return octet_length(raw) - octet_length(_replace(raw.cast("string"), "\t", "")) + 1


def split_fields(line: Column, quoted: bool = False, limit: int = -1) -> Column:
    """Split a line on tabs. With a `limit`, only the fields before that position are reliable.

    If `quoted` is set, a field fully enclosed in double quotes may contain tabs. The quotes are retained,
    so `unquote` only has to run on the fields that are used.
    """
    plain_split = split(line, "\t", limit)
    if not quoted:
        return plain_split
    field = lit(rf"({_QUOTED_FIELD_PATTERN}|[^\t]*+)\t")
    quote_aware_split = regexp_extract_all(concat(line, lit("\t")), field)
    return when(line.contains('"'), quote_aware_split).otherwise(plain_split)


def unquote(field: Column) -> Column:
    """Strip the quotes from a fully quoted field and unescape its doubled quotes. Stray quotes are kept as is."""
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, _replace(content, '""', '"')).otherwise(field)


def fill_unknown(group_key: Column) -> Column:
    """Replace a null grouping key with 'unknown'."""
    return coalesce(group_key, lit("unknown"))


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
