"""Text cleaning functions shared by all sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def first_non_empty(*cols: Column | str) -> Column:
    return F.coalesce(*map(non_empty, cols))


def fill_template(template: str, *values: Column) -> Column:
    """Substitute a value for each `%s` in the template; `format_string` would reparse the template for every row."""
    prefix, *literals = map(F.lit, template.split("%s"))
    parts = [prefix]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), literal]
    return F.concat(*parts)


def remove_first_occurrence(text: Column, substring: Column) -> Column:
    """Remove the first occurrence of `substring`; `replace` would remove all of them."""
    position = F.position(substring, text)
    return F.when(
        position > 0, F.overlay(text, F.lit(""), position, F.length(substring))
    ).otherwise(text)


def url_origin(url: Column | str) -> Column:
    """Return the scheme, host and port of a URL without userinfo, or an empty string if it is not an absolute URL."""
    prefix = F.regexp_extract(url, r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    return F.regexp_replace(prefix, r"://.*@", "://")


def report_text(
    title: Column | str = "title",
    summary: Column | str = "summary",
    separator: str = " ",
) -> Column:
    """Concatenate title and summary, treating nulls as empty strings."""
    return F.concat(null_to_empty(title), F.lit(separator), null_to_empty(summary))


def sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
