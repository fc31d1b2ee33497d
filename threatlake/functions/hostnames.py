"""Extract, validate and normalize hostnames from certificates and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlake.functions.text import strip

# Alphanumeric sequences joined by single dots or by hyphens, with at least one dot. All quantifiers are
# possessive, so a very long name cannot cause backtracking or overflow the regex engine's stack.
_HOSTNAME_PATTERN = r"(?=[a-z0-9-]*+\.)[a-z0-9]++(?:(?:-++|\.)[a-z0-9]++)*+"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PADDING_PATTERN = r"[\p{IsWhite_Space}&&[^\n]]*+"


def is_hostname(name: Column) -> Column:
    """Check whether a name has two or more dot-separated labels of a-z, 0-9 and inner hyphens."""
    return name.rlike(rf"\A{_HOSTNAME_PATTERN}\z")


def hostnames(lines: Column | str) -> Column:
    """Extract the lines that are valid hostnames, normalizing and validating them in a single regex pass."""
    return F.regexp_extract_all(
        F.lower(lines),
        F.lit(
            rf"(?md)^{_PADDING_PATTERN}[*.]*+({_HOSTNAME_PATTERN}){_PADDING_PATTERN}$"
        ),
        1,
    )


def normalize_hostname(name: Column) -> Column:
    """Trim and lowercase a certificate name and remove leading wildcards."""
    return F.ltrim(F.lower(strip(name)), F.lit("*."))


def is_within_domain(host: Column, domain: Column) -> Column:
    """Check whether the host is the domain itself or one of its subdomains."""
    return (host == domain) | host.endswith(F.concat(F.lit("."), domain))


def extract_domain(host: Column | str) -> Column:
    """Return the last two labels of a host."""
    return F.substring_index(host, ".", -2)


def suffixes(host: Column) -> Column:
    """Return the host and all its parent domains, for use as equi-join keys."""
    num_labels = F.size(F.split(host, r"\."))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


def extract_dotted_names(text: Column) -> Column:
    """Extract distinct, lowercased hostname-like tokens with a dot, including defanged ones like `example[.]com`."""
    refanged = F.replace(text, F.lit("[.]"), F.lit("."))
    tokens = F.regexp_extract_all(
        refanged, F.lit(r"(?<![A-Za-z0-9.-])[A-Za-z0-9-]*+\.[A-Za-z0-9.-]++"), 0
    )
    return F.array_distinct(
        F.transform(tokens, lambda token: F.lower(F.btrim(token, F.lit(".-"))))
    )


def is_prose_host(name: Column) -> Column:
    """Check whether a name is a hostname with an alphabetic TLD, which excludes IP addresses and version numbers."""
    return is_hostname(name) & name.rlike(r"\.[a-z]{2,}+\z")


def is_ipv4(name: Column) -> Column:
    """Check whether a name is a dotted-decimal IPv4 address without leading zeros."""
    return name.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z")


def domains_in_prose(text: Column) -> Column:
    """Extract the distinct domains of the hosts mentioned in free text."""
    return F.array_distinct(
        F.transform(
            F.filter(extract_dotted_names(text), is_prose_host),
            lambda host: extract_domain(host),
        )
    )
